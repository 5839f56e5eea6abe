"""Evaluate the models on holdout data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from dimlake.archive import Archive
from dimlake.functions.times import time_literal
from dimlake.learning import queries
from dimlake.learning.artists import (
    artist_communities,
    build_artist_edges,
    recommend_artists,
)
from dimlake.learning.forecast import forecast_hourly_plays
from dimlake.learning.lapse import predict_lapsed_users
from dimlake.learning.matcher import learned_song_matcher
from dimlake.learning.queries import CUTOFF
from dimlake.learning.segments import DAY_PARTS, segment_listeners
from tests.support import (
    NON_DEFAULT_CONF,
    at,
    to_multiset,
    frame,
    play,
    settings,
    song,
    staged_catalog,
    staged_events,
    values,
)


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return Archive(spark, str(data_dir / "sf0.1"))


def split(df, time):
    """Split ``df`` into rows before the cutoff and rows at or after it."""
    is_before_cutoff = F.col(time) < time_literal(CUTOFF)
    return df.where(is_before_cutoff), df.where(~is_before_cutoff)


def area_under_roc(scores, labels):
    positive = scores[labels].to_numpy()[:, None]
    negative = scores[~labels].to_numpy()
    return np.mean((positive > negative) + 0.5 * (positive == negative))


def artists_by_user(df):
    user_artists = defaultdict(set)
    for user, artist in to_multiset(
        df.select("user_id", "artist_id").dropna().distinct()
    ):
        user_artists[user].add(artist)
    return user_artists


def test_recommendations_beat_popularity_baseline_without_data_leakage(sample):
    train_df, holdout_df = split(sample.facts, "start_time")
    train_artists = artists_by_user(train_df)
    holdout_artists = artists_by_user(holdout_df)
    listener_counts = Counter(
        artist for artists in train_artists.values() for artist in artists
    )
    popular_artists = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    baseline = {
        user: [a for a in popular_artists if a not in train_artists[user]][:10]
        for user in train_artists
    }

    def count_hits(recs_by_user):
        return sum(
            not holdout_artists[user].isdisjoint(artists)
            for user, artists in recs_by_user.items()
        )

    recs_df = recommend_artists(sample.facts, CUTOFF)
    assert count_hits(artists_by_user(recs_df)) > 1.5 * count_hits(baseline)
    assert to_multiset(recs_df) == to_multiset(
        recommend_artists(train_df.repartition(3), CUTOFF)
    )


def test_recommends_up_to_ten_unplayed_artists_per_user(
    spark, odd_archive, either_join
):
    train_artists = artists_by_user(
        split(Archive(spark, odd_archive).facts, "start_time")[0]
    )
    recs_by_user = defaultdict(list)
    for row in sorted(queries.recommend_artists(spark, odd_archive).collect()):
        recs_by_user[row.user_id].append(row)

    assert recs_by_user.keys() <= train_artists.keys()
    for user, artists in train_artists.items():
        unplayed_artists, rows = (
            set().union(*train_artists.values()) - artists,
            recs_by_user[user],
        )
        assert [row.position for row in rows] == list(
            range(1, min(10, len(unplayed_artists)) + 1)
        )
        assert len({row.artist_id for row in rows} & unplayed_artists) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_artist_communities_predict_holdout_co_occurrence(sample):
    train_df, holdout_df = split(sample.facts, "start_time")
    communities = (
        artist_communities(train_df, sample.artists).toPandas().set_index("artist_id")
    )
    labels = communities.community_id
    assert (
        labels.index.is_unique
        and (labels[labels].to_numpy() == labels.to_numpy()).all()
    )
    assert (labels.map(labels.value_counts()) == communities.community_size).all()

    edges = build_artist_edges(holdout_df).toPandas()
    endpoint_labels = edges.source.map(labels), edges.target.map(labels)
    outgoing, incoming = (edges.weight.groupby(keys).sum() for keys in endpoint_labels)
    volumes = outgoing.add(incoming, fill_value=0)
    random_baseline = ((volumes / volumes.sum()) ** 2).sum()
    assert (
        np.average(endpoint_labels[0] == endpoint_labels[1], weights=edges.weight)
        > 3 * random_baseline
    )


def test_lapse_risk_ranks_users_without_data_leakage(sample):
    def predict(events):
        return predict_lapsed_users(events, CUTOFF).orderBy("user_id").toPandas()

    predictions = predict(sample.events)
    assert area_under_roc(predictions.risk, predictions.lapsed) > 0.7
    assert np.allclose(
        predictions.risk, predict(split(sample.events, "ts")[0]).risk, atol=2e-6
    )


def test_lapse_windows_are_start_inclusive_and_end_exclusive(spark):
    plays = [
        *[play("2025-01-04", 1), play("2025-01-04", 1), play("2025-03-01", 1)],
        *[play(at("2025-02-01", -1), 2), play(at("2025-03-01", -1), 2)],
        *[
            play(at("2025-01-04", -1), 3),
            play("2025-02-01", 3),
            play("2025-01-20", 3, page="Home"),
        ],
    ]
    predictions = predict_lapsed_users(staged_events(spark, plays), CUTOFF)
    assert sorted(to_multiset(predictions, "user_id", "recent_plays", "lapsed")) == [
        (1, 2, True),
        (2, 1, False),
    ]


def test_short_history_requires_shorter_training_window(spark, caplog):
    lapsed_plays = [play("2025-01-10", user) for user in range(20)]
    active_plays = [
        play(at("2025-01-10", n * 86_400), user)
        for user in range(20, 40)
        for n in range(40)
    ]
    events = staged_events(spark, lapsed_plays + active_plays)
    predictions = predict_lapsed_users(events, CUTOFF, training_days=14).toPandas()
    assert area_under_roc(predictions.risk, predictions.lapsed) == 1
    assert set(values(predict_lapsed_users(events, CUTOFF), "risk")) == {0.5}
    assert "risk is a constant" in caplog.text


def test_rare_listening_pattern_forms_fourth_segment(spark):
    play_hours_by_user = (
        [[0]] * 40 + [[18]] * 40 + [[0] * 19 + [6]] * 20 + [[0] * 99 + [6]]
    )
    plays = [
        play(at("2025-01-01", 3600 * hour), user)
        for user, hours in enumerate(play_hours_by_user)
        for hour in hours
    ]
    assert set(values(segment_listeners(staged_events(spark, plays)), "segment")) == {
        0,
        1,
        2,
        3,
    }


def test_segments_explain_most_of_the_variance(sample):
    users = segment_listeners(sample.events).toPandas()
    shares = users[list(DAY_PARTS)]
    residuals = shares - shares.groupby(users.segment).transform("mean")
    assert set(users.segment) == {0, 1, 2, 3}
    assert np.allclose(shares.sum(axis=1), 1)
    assert (residuals**2).to_numpy().sum() < 0.5 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


def test_identical_listeners_form_one_segment(spark):
    plays = [
        play(f"2025-01-01 {time}", user)
        for user in (1, 2)
        for time in ("05:59", "18:00")
    ]
    segments = segment_listeners(staged_events(spark, plays)).drop("user_id")
    assert to_multiset(segments) == {(0.5, 0, 0, 0.5, 0): 2}


def test_matcher_predicts_holdout_labels_without_data_leakage(sample):
    scored_df = learned_song_matcher(sample.reviews, sample.catalog, CUTOFF)
    labeled_df = scored_df.join(
        sample.reviews.select("review_id", "is_match").dropna(), "review_id"
    )
    pairs = labeled_df.toPandas()
    assert area_under_roc(pairs.probability, pairs.is_match) > 0.95
    assert (pairs.predicted == pairs.is_match).mean() > 0.9

    train_df, holdout_df = split(sample.reviews, "reviewed_at")
    flipped_labels_df = holdout_df.withColumn("is_match", ~F.col("is_match")).union(
        train_df
    )
    assert to_multiset(
        learned_song_matcher(flipped_labels_df, sample.catalog, CUTOFF)
    ) == to_multiset(scored_df)


def test_matcher_compares_review_with_all_catalog_records_for_song(spark):
    durations = {"Alpha": 300, "Middle": 200, "Zulu": 100}
    catalog = [
        song("S1", title=title, duration=duration)
        for title, duration in durations.items()
    ]
    catalog.append(song("S2", title="Plain", duration=200))
    reviewed_at = at("2025-01-01")
    reviews = [(n, "Band", "Plain", "200", "S2", True, reviewed_at) for n in range(20)]
    reviews += [
        (n, "Band", "Other", "300", "S2", False, reviewed_at) for n in range(20, 40)
    ]
    reviews += [(40, "Band", "Middle", "200", "S1", None, None)]
    base_schema = (
        "review_id long, artist string, song string, length string, song_id string"
    )
    reviews_df = frame(
        spark, f"{base_schema}, is_match boolean, reviewed_at timestamp_ntz", reviews
    )
    assert (
        learned_song_matcher(reviews_df, staged_catalog(spark, catalog), CUTOFF)
        .first()
        .predicted
    )


def test_matcher_scores_each_non_training_review_once(spark, odd_archive, either_join):
    is_training_row = (F.col("reviewed_at") < time_literal(CUTOFF)) & F.col(
        "is_match"
    ).isNotNull()
    expected_df = Archive(spark, odd_archive).reviews.where(
        ~is_training_row.eqNullSafe(True)
    )
    scored_df = queries.learned_song_matcher(spark, odd_archive)
    assert to_multiset(scored_df, "review_id", "song_id") == to_multiset(
        expected_df, "review_id", "song_id"
    )
    assert all(
        0 <= probability <= 1 for probability in values(scored_df, "probability")
    )


def test_forecast_beats_mean_baseline_without_data_leakage(sample):
    def predict(events):
        return (
            forecast_hourly_plays(events, CUTOFF)
            .orderBy("region", "hour_start")
            .toPandas()
        )

    train_df = split(sample.events, "ts")[0]
    forecast = predict(sample.events)
    assert np.allclose(forecast.forecast_plays, predict(train_df).forecast_plays)

    hourly_plays = forecast.groupby("hour_start")[
        ["actual_plays", "forecast_plays"]
    ].sum()
    january_mean = train_df.where("page = 'NextSong' AND year(ts) = 2025").count() / (
        31 * 24
    )
    mae = (hourly_plays.forecast_plays - hourly_plays.actual_plays).abs().mean()
    assert mae < 0.8 * (january_mean - hourly_plays.actual_plays).abs().mean()


def test_forecast_is_exact_for_constant_weekly_seasonality(spark):
    evenings = [at("2025-01-04 20:00", day * 86_400) for day in range(56)]
    plays = [
        play(ts, location="Up, Down, QB")
        for ts in evenings
        for _ in range(ts.isoweekday())
    ]
    forecast = forecast_hourly_plays(
        staged_events(spark, [*plays, play("1970-01-01")]), CUTOFF
    )
    assert to_multiset(forecast, "region") == {("QB",): 672, ("unknown",): 672}
    hourly_plays = forecast.toPandas()
    assert np.allclose(hourly_plays.forecast_plays, hourly_plays.actual_plays)


@pytest.mark.parametrize(
    ("query", "valid"),
    [
        (queries.predict_lapsed_users, "risk BETWEEN 0 AND 1"),
        (queries.listener_segments, "segment BETWEEN 0 AND 3"),
        (queries.forecast_hourly_plays, "forecast_plays BETWEEN 0 AND 1e6"),
        (queries.artist_communities, "community_id IS NOT NULL"),
    ],
)
def test_edge_case_rows_produce_valid_predictions(spark, odd_archive, query, valid):
    with settings(spark, NON_DEFAULT_CONF):
        assert set(values(query(spark, odd_archive), F.expr(valid))) == {True}
