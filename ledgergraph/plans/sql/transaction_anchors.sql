SELECT txid, anchor FROM anchors
