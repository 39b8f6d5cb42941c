"""encore: listening-history analytics and recommendations on Spark.

Loads polled play events into a deduplicated, partitioned history table;
reports top songs, artists and genres over recent plays, a trailing window
and all time; and ranks related catalog tracks for every listener by their
mean audio-feature distance to that listener's most played tracks.

Every operator is a function from DataFrames to DataFrames built from Spark's
own relational operators, so Catalyst plans, prunes and pushes down the work.
Operators that group or rank take ``by``, a tuple of partition columns:
``by=()`` treats the whole table as one listener, ``by=("user_id",)`` runs the
same logic for every listener at once.
"""

__all__ = ["schemas", "session"]
