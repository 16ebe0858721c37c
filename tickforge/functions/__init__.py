"""Column expressions used by the operators.  All are built-in Spark SQL
expressions (whole-stage codegen), except the JSON field decoder, which is an
Arrow-batched pandas UDF."""
