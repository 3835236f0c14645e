"""Jobs composed from the operators.  Each job takes the Spark session and the
folder of stored tables (``<folder>/<table>.parquet``), plus options, and
returns its result as a DataFrame; jobs that write tables put them in a
fresh folder under the session's shared checkpoint folder unless told where."""
