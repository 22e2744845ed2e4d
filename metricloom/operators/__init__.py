"""DataFrame-to-DataFrame transformations.

*Events* are rows from one or both event logs, as returned by ``sources.readers``. ``keys`` are the
grouping columns that identify independent series or comparisons; all groups are processed at once.
"""
