SELECT t.txid AS raw_txid, height, o.n AS n, o.scriptPubKey."type" AS "type",
       CASE WHEN len(list_filter(o.scriptPubKey.addresses, lambda a: a IS NOT NULL)) > 0
            THEN array_to_string(list_filter(o.scriptPubKey.addresses, lambda a: a IS NOT NULL), ' | ') END AS label
FROM (SELECT height, unnest(t.vout) AS o, t FROM (SELECT height, unnest(tx) AS t FROM dblocks))
