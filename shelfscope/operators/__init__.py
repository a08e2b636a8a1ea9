"""DataFrame-to-DataFrame operators that work on any table.

Column names and model settings are passed as arguments. Most operators accept ``by``, a list of grouping
columns, and process each group independently. Null keys form their own group. Grouping column names must not
collide with the columns that the operator adds, such as ``n``, ``weight`` or ``value``.
"""
