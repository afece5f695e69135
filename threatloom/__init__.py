"""threatloom: Spark-native analytics over network sensor logs and carved files.

The library turns connection, HTTP, DNS and file-transfer logs into per-host
behaviour features and anomaly scores, scores carved files with a boosted-tree
classifier and explains each score, merges threat-intel feeds, and correlates
all of it into ranked alerts, host graphs and analyst reports.  Every step is a
DataFrame transformation that Catalyst plans; Python runs inside tasks only
where no built-in expression can (byte histograms, tree explanations,
isolation-forest trees), always over Arrow batches.

Sub-packages:

* ``sources``   -- declared schemas, readers and writers (logs, TSV uploads,
  carved files, training tables, published result tables).
* ``functions`` -- column expressions (entropy, severity bands, scores).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs over a folder of tables.
* ``streaming`` -- Structured Streaming versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"
