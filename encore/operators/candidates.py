"""Candidate tracks related to a listener's seeds by shared artists and genres.

Tags of an artist are ``artist:<id>`` and one ``genre:<g>`` per genre; a
track has the tags of all its credited artists, and its score for a listener
is the number of distinct tags it shares with the listener's seed artists.
Candidates are the ``k`` best tracks by score, then track id.

Joining every seed tag to every track carrying it would pair each listener
with a large share of the catalog through popular genres or prolific
artists. Instead tracks that must score alike are grouped, and only groups
meet listeners. All of it is exact:

* Tracks with the same set of credited artists carry the same tags, so they
  score alike for every listener; within such a group only the ``k``
  smallest ids can ever be candidates. Groups that credit a seed artist are
  scored in full, and only a listener's ``k`` best groups (by score, then
  smallest id) can contribute.
* Every other track scores through genres alone, so tracks with the same
  genre set score alike and are grouped the same way.
* Genre groups are compared with listeners inside tasks, some thousand
  listeners with one block of groups at a time. Only the ``k`` best groups that
  a block has for a listener leave the task. So no table holds the pairs of
  listeners and groups that share a genre, whose number grows with the square
  of the input.

A track scored only through genres although it credits a seed artist gets
too low a score, but then ``k`` better tracks outrank it either way, so the
final top ``k`` is unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.ranking import top_k

GROUP_SEPARATOR = "\u001f"
LISTENERS_AT_ONCE = 20_000
GROUPS_AT_ONCE = 250_000


def _join_by(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join on the listener columns; with no listener columns the right side
    is the single row of the one listener and is broadcast.

    Rows without a partner stay, with nulls. An inner join would filter null
    listeners out of what both sides are made from; the seeds would then differ
    from those that other steps use, and Spark would compute them twice."""
    if by:
        return left.join(right, list(by), "full")
    return left.crossJoin(F.broadcast(right))


def _best_of_block(listeners: pa.Table, groups: pa.Table, by: Sequence[str], k: int) -> pa.Table:
    """Each listener's ``k`` best groups among ``groups``, in no order."""
    groups = groups.take(pc.sort_indices(groups, sort_keys=[("first_track", "ascending")], null_placement="at_start"))
    carried, wanted = groups["group_genres"].combine_chunks(), listeners["seed_genres"].combine_chunks()
    names = carried.flatten().dictionary_encode()
    carriers = pc.list_parent_indices(carried).to_numpy()[np.argsort(names.indices.to_numpy(), kind="stable")]
    sizes = np.bincount(names.indices.to_numpy(), minlength=len(names.dictionary))
    # Frequent genres as one flag per group, which add up faster; the others as lists of groups.
    genres = np.split(carriers, np.cumsum(sizes)[:-1]) if len(sizes) else []
    frequent = sizes > len(groups) / 100
    for i in np.flatnonzero(frequent):
        flags = np.zeros(len(groups), np.uint8)
        flags[genres[i]] = 1
        genres[i] = flags

    known = pc.index_in(wanted.flatten(), names.dictionary)
    owners = pc.list_parent_indices(wanted).filter(known.is_valid()).to_numpy()
    codes = known.drop_null().to_numpy()
    ends = np.searchsorted(owners, np.arange(len(listeners) + 1))
    score = np.zeros(len(groups), np.min_scalar_type(int(np.diff(ends).max(initial=0))))
    rows, best, scores = [], [], []
    for row in range(len(listeners)):
        score[:] = 0
        for code in codes[ends[row]:ends[row + 1]]:
            if frequent[code]:
                score += genres[code]
            else:
                score[genres[code]] += 1
        places = k
        for shared in range(int(score.max(initial=0)), 0, -1):
            found = np.flatnonzero(score == shared)[:places]
            rows.append(np.full(len(found), row))
            best.append(found)
            scores.append(np.full(len(found), shared))
            places -= len(found)
            if not places:
                break
    whole = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
    found = groups.select(["genre_set", "first_track"]).take(whole(best))
    columns = {c: listeners[c].take(whole(rows)) for c in by} | {c: found[c] for c in found.column_names}
    return pa.table(columns | {"score": pa.array(whole(scores), pa.int32())})


def genre_group_matches(seed_sets: DataFrame, groups: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Each listener's ``k`` best groups by number of shared genres, as ``score``,
    then ``first_track``. Groups that share none are left out.

    ``seed_sets`` has each listener's distinct ``seed_genres``; ``groups`` has the
    distinct ``group_genres`` and the ``first_track`` of each ``genre_set``.
    """
    blocks = lambda rows, size: rows.select(F.greatest(F.ceil(F.count(F.lit(1)) / size), F.lit(1)).cast("int")).scalar()
    listener_blocks, group_blocks = blocks(seed_sets, LISTENERS_AT_ONCE), blocks(groups, GROUPS_AT_ONCE)
    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    listener_block = F.pmod(F.xxhash64(*by), listener_blocks).cast("int") if by else F.lit(0)
    listeners = seed_sets.select(*by, "seed_genres", listener_block.alias("listener_block"), every(group_blocks).alias("group_block"))
    met = groups.select(
        "genre_set", "first_track", "group_genres",
        every(listener_blocks).alias("listener_block"), F.pmod(F.xxhash64("genre_set"), group_blocks).cast("int").alias("group_block"),
    )
    pair = ["listener_block", "group_block"]
    fields = [f"`{c}` {seed_sets.schema[c].dataType.simpleString()}" for c in by]
    found = listeners.groupBy(*pair).cogroup(met.groupBy(*pair)).applyInArrow(
        lambda some, block: _best_of_block(some, block, by, k), ", ".join([*fields, "genre_set string, first_track string, score int"])
    )
    return top_k(found, [F.col("score").desc(), F.col("first_track").asc()], k, by)


def seed_artist_ids(resolved_tracks: DataFrame, resolved_artists: DataFrame, tracks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Seed artists: resolved names plus everyone credited on a seed track."""
    credited = resolved_tracks.join(tracks.select("track_id", "artist_ids"), "track_id").select(
        *by, F.explode("artist_ids").alias("artist_id")
    )
    named = resolved_artists.select(*by, "artist_id")
    return named.unionByName(credited).where(F.col("artist_id").isNotNull()).distinct()


def track_profiles(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Per track: its distinct credited artist ids and the sorted, distinct
    genres of those artists."""
    credited = tracks.select("track_id", F.explode("artist_ids").alias("artist_id")).where(F.col("artist_id").isNotNull())
    with_genres = credited.join(artists.select("artist_id", "genres"), "artist_id", "left")
    profiles = with_genres.groupBy("track_id").agg(
        F.array_distinct(F.collect_list("artist_id")).alias("track_artists"),
        F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.collect_list(F.coalesce("genres", F.array())))))).alias("track_genres"),
    )
    return profiles


def generate_candidates(
    resolved_tracks: DataFrame,
    resolved_artists: DataFrame,
    tracks: DataFrame,
    artists: DataFrame,
    by: Sequence[str] = (),
    k: int = 50,
    genres: Sequence[str] = (),
    listeners: DataFrame | None = None,
) -> DataFrame:
    """Top ``k`` related tracks per listener with their shared-tag score.

    ``tracks`` must hold one row per track id. With ``genres``, only tracks of
    an artist with one of them can be candidates, and they count as tags of all
    ``listeners``, also of those without seeds.
    """
    seeds = seed_artist_ids(resolved_tracks, resolved_artists, tracks, by)
    seed_sets = seeds.join(artists.select("artist_id", "genres"), "artist_id", "left").groupBy(*by).agg(
        F.collect_set("artist_id").alias("seed_artists"),
        F.array_distinct(F.array_compact(F.flatten(F.collect_list(F.coalesce("genres", F.array()))))).alias("seed_genres"),
    )
    profiles = track_profiles(tracks, artists)
    if genres:
        entered = F.array(*map(F.lit, genres)).cast("array<string>")
        profiles = profiles.where(F.arrays_overlap("track_genres", entered))
        known = lambda column: F.coalesce(column, F.array().cast("array<string>")).alias(column)
        seed_sets = listeners.select(*by).distinct().join(seed_sets, list(by), "left").select(
            *by, known("seed_artists"), F.array_union(known("seed_genres"), entered).alias("seed_genres")
        )

    # Tracks credited to a seed artist, grouped by their artist set and
    # scored on artists and genres.
    artist_sets = profiles.withColumn("artist_set", F.array_join(F.array_sort("track_artists"), GROUP_SEPARATOR))
    artist_members = top_k(artist_sets.select("artist_set", "track_id"), [F.col("track_id").asc()], k, ("artist_set",))
    artist_groups = artist_sets.groupBy("artist_set").agg(
        F.min("track_id").alias("first_track"),
        F.first("track_artists").alias("group_artists"),
        F.first("track_genres").alias("group_genres"),
    )
    credited = artist_groups.select("artist_set", F.explode("group_artists").alias("artist_id"))
    met_artists = seeds.join(credited, "artist_id").select(*by, "artist_set").distinct().join(artist_groups, "artist_set")
    artist_group_scores = _join_by(met_artists, seed_sets, by).select(
        *by, "artist_set", "first_track",
        (F.size(F.array_intersect("group_artists", "seed_artists"))
         + F.size(F.array_intersect("group_genres", "seed_genres"))).alias("score"),
    )
    best_artist_groups = top_k(artist_group_scores, [F.col("score").desc(), F.col("first_track").asc()], k, by)
    artist_scored = best_artist_groups.join(artist_members.select("artist_set", "track_id"), "artist_set").select(
        *by, "track_id", "score"
    )

    # Everything else scores through genres alone, one genre set at a time.
    grouped = profiles.where(F.size("track_genres") > 0).withColumn(
        "genre_set", F.array_join("track_genres", GROUP_SEPARATOR)
    )
    group_members = top_k(grouped.select("genre_set", "track_id"), [F.col("track_id").asc()], k, ("genre_set",))
    groups = grouped.groupBy("genre_set").agg(
        F.min("track_id").alias("first_track"), F.first("track_genres").alias("group_genres")
    )
    best_groups = genre_group_matches(seed_sets.select(*by, "seed_genres"), groups, by, k)
    genre_scored = best_groups.join(group_members.select("genre_set", "track_id"), "genre_set").select(
        *by, "track_id", "score"
    )

    scored = artist_scored.unionByName(genre_scored).groupBy(*by, "track_id").agg(
        F.max("score").cast("long").alias("score")
    ).where(F.col("score") > 0)
    ranked = top_k(scored, [F.col("score").desc(), F.col("track_id").asc()], k, by)
    return ranked.select(*by, "rank", "track_id", "score")
