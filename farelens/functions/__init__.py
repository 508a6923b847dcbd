"""Column expressions used by the operators: predicates, calendar parts,
text scrubbing, binning and key hashing. All are built-in Spark functions,
so they run inside whole-stage codegen."""
