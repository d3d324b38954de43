"""Detect and redact personally identifiable information (PII).

Matches of four strict base patterns are always included. In addition, high-recall generators
propose overlapping candidate spans, and gradient-boosted trees score each on its format and
context. Candidates whose calibrated probability reaches the threshold for their kind are added.
"""
