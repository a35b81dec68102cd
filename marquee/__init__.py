"""Film and television catalogue analytics on Spark DataFrames.

The catalogue is four tables (titles, ratings, crews, people) plus the raw
tab-separated lines of the weekly dumps that update them.  ``marquee.sources``
reads and validates them, ``marquee.operators`` holds the reusable building
blocks, ``marquee.plans`` composes them into the catalogue's questions and
maintenance jobs, and ``marquee.streaming`` runs the dump ingestion
continuously.  Every query is a lazy DataFrame: nothing is collected.
"""

__version__ = "0.1.0"
