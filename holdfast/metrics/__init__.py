"""Exact reports on activity, retention, churn and subscriptions.

Every report takes a session and a ``source``: the folder of an extract, or a
:class:`~holdfast.warehouse.Warehouse` to set parameters or to read stored marts. Months are given
as their first day, and shares run from 0 to 1.
"""
