"""Generic distributed operators that Spark lacks. They work on intervals and keys, with no genetics-specific logic."""
