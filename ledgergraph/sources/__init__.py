"""Reading and writing: block documents, the landing zone, the flat
relational store, cluster tables and the size-histogram CSV."""
