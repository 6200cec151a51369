"""Domain jobs. Each module holds DataFrame-to-DataFrame operators, ``run_*``
functions that read the input tables from a folder, and, where a result can be
stated in SQL, the DuckDB SQL that the tests compare it with."""
