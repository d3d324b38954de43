"""Approximate metrics, fitted curves, forecasts and model scores.

As in :mod:`holdfast.metrics`, ``source`` is an extract directory or a warehouse. Sketches and
models are stored under the warehouse's target directory.
"""
