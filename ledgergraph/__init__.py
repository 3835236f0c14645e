"""ledgergraph: Bitcoin-style ledger analytics on Spark DataFrames.

Block documents become typed transaction, input and output tables; each
input is resolved to the output it spends; addresses spent together are
grouped into probable-owner clusters by connected components; the
clusters serve explorer lookups, size statistics and data checks.

Every job is a plain ``DataFrame -> DataFrame`` function, with reading
and writing kept at the edges (``ledgergraph.sources``).
"""

__version__ = "0.1.0"
