"""Column expressions: scalar reads and scores (``scalars``), JSON body checks
(``payloads``) and column-name cleaning (``names``)."""
