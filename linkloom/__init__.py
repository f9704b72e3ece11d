"""Link-graph analytics for wikis on Apache Spark: from dump files to graphs, ranks and reports."""

__version__ = "0.1.0"
