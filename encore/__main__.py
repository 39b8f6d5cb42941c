"""Run a job from the command line.

    python -m encore list
    python -m encore run top_songs --tables /data/music --show 20
    python -m encore run recommend --tables /data/music --output /data/music/ranked_out
    python -m encore ingest --tables /data/music --history /data/history [--late keep]

``run`` writes the job's result as Parquet to ``--output`` when given, and
otherwise prints its first ``--show`` rows. Reports over the past 30 days end
now, or at ``--as-of``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime, timezone

from encore.plans import dashboard, feed, ingest, recommend, reports
from encore.session import build_session
from encore.sources import tables

JOBS = {
    name: getattr(module, name)
    for module, names in (
        (reports, [
            "top_songs", "top_songs_by_listener", "top_artists", "top_artists_by_listener",
            "top_genres", "top_genres_by_listener", "top_songs_30d", "top_songs_30d_exact",
            "top_songs_30d_by_listener", "top_artists_30d", "top_artists_30d_by_listener",
            "top_genres_30d", "top_genres_30d_by_listener", "trailing_window", "trailing_window_exact",
            "recent_plays", "recent_plays_by_listener", "recent_top_artists", "recent_top_genres",
            "recent_top_songs", "recent_top_artists_global", "recent_top_genres_global",
            "recent_top_songs_global",
        ]),
        (feed, [
            "scan_play_feed", "scan_history", "rejected_feed_items", "flatten_plays", "dedupe_batch",
            "latest_play", "history_key_violations", "classify_feed_items", "inserted_counts",
            "payload_rejections",
        ]),
        (recommend, [
            "track_features", "track_credits", "seed_tracks", "seed_artists", "resolve_track_ids",
            "resolve_artist_ids", "generate_candidates", "profile_tracks", "candidate_features",
            "pair_distances", "mean_distance", "recommend", "recommend_global", "recommend_by_genre", "read_recommendations",
        ]),
        (ingest, ["parse_feed_payloads"]),
        (dashboard, ["listening_report", "listening_report_by_listener"]),
    )
    for name in names
}


def _instant(text: str) -> datetime:
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def report_time(job: str, as_of: datetime | None) -> dict[str, datetime]:
    """The ``as_of`` argument of jobs that have one: the given time, or now."""
    if "as_of" not in inspect.signature(JOBS[job]).parameters:
        return {}
    return {"as_of": as_of or datetime.now(timezone.utc)}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run the command."""
    parser = argparse.ArgumentParser(prog="encore", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--as-of", type=_instant, help="when 30-day reports end, e.g. 2024-12-31T00:00 (UTC; default: now)")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    load = sub.add_parser("ingest", help="load the play feed of --tables into a history table")
    load.add_argument("--tables", required=True)
    load.add_argument("--history", required=True, help="history table folder (created if absent)")
    load.add_argument("--late", choices=("drop", "keep"), default="drop")
    load.add_argument("--batch-id", help="stable id, so a retried run resumes the same batch (default: from the polls)")
    load.add_argument("--master")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            summary = (JOBS[name].__doc__ or "").strip().split("\n\n")[0].replace("\n", " ")
            print(f"{name:32} {' '.join(summary.split())}")
        return 0
    spark = build_session(f"encore-{args.command}", args.master)
    if args.command == "run":
        result = JOBS[args.job](spark, args.tables, **report_time(args.job, args.as_of))
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
        return 0
    loaded = ingest.load_play_feed(
        spark, tables.play_feed(spark, args.tables), tables.artists(spark, args.tables), args.history,
        late=args.late, batch_id=args.batch_id or ingest.batch_name(tables.play_feed(spark, args.tables)),
    )
    print(f"rows added: {loaded.rows_added}; invalid items set aside: {loaded.invalid_items}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
