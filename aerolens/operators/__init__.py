"""DataFrame-to-DataFrame operators over topics, readings and the lake.

Each operator takes and returns DataFrames and works on batch and streaming
input alike unless its docstring says otherwise.
"""
