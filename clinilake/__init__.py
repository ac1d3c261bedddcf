"""clinilake: a Spark-native clinical and genomics data lake.

The package turns multi-site registry, lab, variant, diagnosis and
medication exports into a three-zone lake (raw, refined, consumption)
with quality metrics, reports, chart tables and checksummed manifests.

Layout:

* ``functions``  - column expressions (number and date parsing, labels).
* ``sources``    - readers for CSV, JSON, Parquet, keyed JSON and files.
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``plans``      - jobs that compose operators over an input folder.
* ``streaming``  - Structured Streaming and incremental-merge jobs.
"""

__version__ = "0.1.0"
