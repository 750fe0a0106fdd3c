"""centrum: k-means clustering and cluster scoring as Spark DataFrame jobs.

The package clusters numeric points with Lloyd's algorithm, assigns rows to
their nearest centroid, reads and writes the plain-text point, centroid and
cluster formats, and scores clusterings against known labels.  Every
operator is a DataFrame plan built from Spark's own expressions; the only
driver-side work is the k-means loop, which moves k x d numbers per pass.

Layout:
    functions/  column expressions: vector validity, distances, nearest
                centroid, number parsing and rendering
    sources/    readers for the measurement tables and the text formats,
                and the sinks that write them back
    operators/  table-level operators: assignment, cluster aggregates,
                label scores, clustering comparison, quality measures
    plans/      the k-means fit loop and the end-to-end jobs
    streaming/  Structured Streaming versions of assignment and parsing
"""

__version__ = "0.1.0"
