"""DataFrame operators: reshaping and joins (``reshape``), one winner per key
(``latest``), profiles (``profile``), paged listings (``paging``) and per-key
sequences (``sequence``)."""
