"""Generic, table-agnostic DataFrame operators.

DataFrames are unordered, so order-dependent operators take ``order_by``. Many also take ``by``
to operate per group, and none assumes that a group fits in a single task.
"""
