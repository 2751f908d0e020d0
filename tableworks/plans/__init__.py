"""Jobs over a folder of stored tables, each a function of ``(spark, data_dir)``.

``gradebook``, ``games``, ``roster``, ``pitching``, ``directory``, ``prices``,
``responses``, ``crew``, ``metro``, ``storage``, ``live``, ``ingest`` and the
single building blocks in ``basics``.
"""
