"""DataFrame operators: ledger shaping, graph algorithms, cluster statistics,
data checks, explorer request handling and CoinJoin detection."""
