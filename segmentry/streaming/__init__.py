"""Streaming jobs that update tables incrementally as order, payment and review files arrive.

Each job processes the files added to a table's directory since its last run with the same ``output_dir``,
then exits. Run it on a schedule or restart it after an interruption: every row is processed exactly once.
"""
