"""End-to-end jobs for each dataset, composed from the operators.

Functions named ``run_*`` write their result and return it. The others only build DataFrames, though
some run a fitting step first. Text jobs take DataFrames of lines, as returned by ``read_lines``.
"""
