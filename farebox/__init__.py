"""farebox: Spark jobs for monthly taxi trip files and the side data around them.

The package reads landed trip files (typed Parquet rows and raw CSV lines), loads
them repeatably into row-profile and warehouse-profile tables, answers trip, zone
and revenue questions, audits files before loading, fits and serves a linear tip
model, parses stored API payloads, and embeds release notes for retrieval.

Layout:

* ``sources``   - reading tables, parsing CSV lines and JSON payloads
* ``functions`` - column expressions (fingerprints, number text, time parts, money)
* ``operators`` - reusable DataFrame operators (joins, ordinals, top-k, quantiles)
* ``sinks``     - table writes (replace, append, partitioned, JDBC)
* ``models``    - the linear tip model (fit, score, explain, export)
* ``retrieval`` - lexical embeddings, exact top-k search, grounded prompts
* ``streaming`` - Structured Streaming loads and scoring
* ``plans``     - one function per job, taking ``(spark, root)`` where ``root`` is
  the folder that holds the input tables; ``python -m farebox`` runs one by name
"""

__version__ = "0.1.0"
