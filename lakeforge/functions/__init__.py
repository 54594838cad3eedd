"""Column expressions. All are built-in Spark expressions (whole-stage codegen) except
``fold_text``, a vectorized pandas UDF for Unicode normalization, which Spark lacks."""
