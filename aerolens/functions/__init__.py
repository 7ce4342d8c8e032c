"""Column expressions: decoding, encoding, alert text, time parts and keys.

Everything here builds built-in Spark expressions, so it runs inside
whole-stage code generation on the executors and works unchanged on batch and
streaming DataFrames.
"""
