"""Column expressions that use only Spark SQL built-ins, so they stay in whole-stage codegen."""
