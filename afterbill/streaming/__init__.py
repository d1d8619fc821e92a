"""Jobs that read the source tables as streams and maintain their results in stored tables.

Each call processes the files that have arrived since the previous run and returns the stored result,
so a job can be scheduled as often as needed. Pass the same ``output_dir`` to resume.

Rows can reach the warehouse months late and an audit must not drop any, so these jobs set no watermark.
Operator state could never be evicted without one, so they keep their state in stored tables instead,
which each micro-batch updates together with its results.
"""
