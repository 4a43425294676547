"""Assertions for queries that guarantee an error bound or quality threshold, not exact rows.

Each check takes the query's result rows and the data folder.
"""

import json
import math
from collections import Counter, defaultdict

import numpy as np

from cabinvoice.statements import statement
from tests.brute_force import LABELS
from tests.support import assert_rows_equal, database, read_records, rows


def _tokenize_tweets(data_dir: str, tweets_sql: str, columns: str) -> list[tuple]:
    sql = f"WITH tweets AS ({tweets_sql}) SELECT {columns} FROM ({statement('tokenized_tweets')})"
    return rows(database(data_dir).sql(sql))


def chart_json_export(results: list[tuple], data_dir: str) -> None:
    def flatten_json(records: list[tuple]) -> list[tuple]:
        objects = [json.loads(row[-1]) for row in records]
        return [
            (*row[:-1], *fields, *fields.values())
            for row, fields in zip(records, objects)
        ]

    assert_rows_equal(
        flatten_json(results),
        flatten_json(rows(database(data_dir).sql(statement("chart_records")))),
    )


def approx_trust_quantiles(results: list[tuple], data_dir: str) -> None:
    trust_by_channel = defaultdict(list)
    for _, channel, trust in rows(database(data_dir).sql(statement("filter_not_null"))):
        trust_by_channel[channel].append(trust)
    assert sorted(row[:2] for row in results) == sorted(
        (c, len(v)) for c, v in trust_by_channel.items()
    )
    for channel, n, *estimates in results:
        sorted_values = sorted(trust_by_channel[channel])
        for q, estimate in zip((0.1, 0.5, 0.9), estimates):
            low = math.floor((q - 0.001) * n)
            high = math.ceil((q + 0.001) * n + 1)
            assert (
                sorted_values[max(low, 1) - 1]
                <= estimate
                <= sorted_values[min(high, n) - 1]
            )


def approx_distinct_complaints(results: list[tuple], data_dir: str) -> None:
    exact = database(data_dir).sql(
        """SELECT grouping(airline) = 1, airline, count(*), count(DISTINCT tweet_id),
                  count(DISTINCT worker_id)
           FROM feedback WHERE airline_sentiment = 'negative' GROUP BY ROLLUP (airline)"""
    )
    expected = {row[:3]: row[3:] for row in rows(exact)}
    assert_rows_equal([row[:3] for row in results], list(expected))
    for row in results:
        for estimate, exact_count in zip(row[3:], expected[row[:3]]):
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def approx_frequent_words(results: list[tuple], data_dir: str) -> None:
    tweets = _tokenize_tweets(
        data_dir, "FROM feedback WHERE airline_sentiment = 'negative'", "tokens"
    )
    counts = Counter(word for (tokens,) in tweets for word in tokens)
    total = counts.total()
    assert {word for word, n in counts.items() if 1000 * n >= total} <= {
        row[0] for row in results
    }
    for word, occurrences, total_tokens in results:
        assert total_tokens == total
        assert abs(occurrences - counts[word]) <= total / 2000 <= counts[word]


def sampled_accuracy(results: list[tuple], data_dir: str) -> None:
    [(row_count, sample_size, accuracy)] = results
    [(num_tweets, num_correct, *_)] = rows(
        database(data_dir).sql(statement("overall_accuracy"))
    )
    if num_tweets <= 25_000:
        assert_rows_equal(
            results,
            [
                (
                    num_tweets,
                    num_tweets,
                    num_correct / num_tweets if num_tweets else None,
                )
            ],
        )
    else:
        assert row_count == num_tweets and 15_000 <= sample_size <= 25_000
        assert abs(accuracy - num_correct / num_tweets) <= 0.02


def gain_over_majority_baseline(pairs: list[tuple[str, str]]) -> float:
    """Return the accuracy of (predicted, actual) pairs minus the majority-class baseline."""
    majority_count = max(Counter(actual for _, actual in pairs).values())
    return (
        sum(predicted == actual for predicted, actual in pairs) - majority_count
    ) / len(pairs)


def _assert_equal_texts_agree(results: list[tuple], gold: list[dict]) -> None:
    text_by_id = {tweet["row_id"]: tweet["text"] for tweet in gold}
    assert len({(text_by_id[row[0]], row[1]) for row in results}) == len(
        {text_by_id[row[0]] for row in results}
    )


def learned_sentiment(results: list[tuple], data_dir: str) -> None:
    gold = read_records(data_dir, "gold")
    assert_rows_equal(
        [(row[0], row[3]) for row in results],
        [(tweet["row_id"], tweet["airline_sentiment_gold"]) for tweet in gold],
    )
    assert all(
        label in LABELS and 0 <= confidence <= 1 for _, label, confidence, _ in results
    )
    _assert_equal_texts_agree(results, gold)
    labelled_pairs = [(row[1], row[3]) for row in results if row[3] in LABELS]
    assert gain_over_majority_baseline(labelled_pairs) >= 0.15


def learned_negative_reason(results: list[tuple], data_dir: str) -> None:
    gold = read_records(data_dir, "gold")
    gold = [row for row in gold if row["airline_sentiment_gold"] == "negative"]
    assert_rows_equal(
        [(row[0], row[2]) for row in results],
        [(tweet["row_id"], tweet["negativereason_gold"]) for tweet in gold],
    )
    reasons = {
        row[3] for row in rows(database(data_dir).sql(statement("filter_equals")))
    }
    assert {row[1] for row in results} <= reasons - {None}
    _assert_equal_texts_agree(results, gold)
    assert (
        gain_over_majority_baseline([row[1:] for row in results if row[2] is not None])
        >= 0.25
    )


def learned_word_polarity(results: list[tuple], data_dir: str) -> None:
    tweets = _tokenize_tweets(data_dir, "FROM gold", "airline_sentiment_gold, tokens")
    tweets = [
        (LABELS.index(label) - 1, set(tokens))
        for label, tokens in tweets
        if label in LABELS
    ]
    counts = Counter(word for _, words in tweets for word in words)
    assert_rows_equal(
        [row[:2] for row in results],
        [entry for entry in counts.items() if entry[1] >= 5],
    )
    if not results:
        return
    [intercept] = {row[3] for row in results}
    word_to_index = {row[0]: index for index, row in enumerate(results, start=1)}
    gram = np.diag([0.0] + [10.0] * len(results))
    moments = np.zeros(len(results) + 1)
    for target, words in tweets:
        feature_indices = [
            0,
            *(word_to_index[word] for word in words if word in word_to_index),
        ]
        gram[np.ix_(feature_indices, feature_indices)] += 1
        moments[feature_indices] += target

    def ridge_loss(weights: np.ndarray) -> float:
        sum_of_squares = sum(target**2 for target, _ in tweets)
        return weights @ gram @ weights - 2 * weights @ moments + sum_of_squares

    fitted_weights = np.array([intercept, *(row[2] for row in results)])
    assert ridge_loss(fitted_weights) <= 1.01 * ridge_loss(
        np.linalg.solve(gram, moments)
    )


def annotator_segments(results: list[tuple], data_dir: str) -> None:
    expected_features = database(data_dir).sql(
        """SELECT worker_id, avg((airline_sentiment = 'negative')::INT),
                  avg((airline_sentiment = 'neutral')::INT),
                  avg((airline_sentiment = 'positive')::INT), avg(trust)
           FROM (SELECT DISTINCT * FROM feedback)
           WHERE worker_id IS NOT NULL AND trust BETWEEN 0 AND 1
             AND airline_sentiment IN ('negative', 'neutral', 'positive')
           GROUP BY worker_id"""
    )
    assert_rows_equal([row[:5] for row in results], expected_features)
    if not results:
        return
    points = np.array([row[1:5] for row in results])
    cluster_ids = np.array([row[5] for row in results])
    num_distinct = len({row[1:5] for row in results})
    assert len({row[1:] for row in results}) == num_distinct
    assert set(cluster_ids) == set(range(min(4, num_distinct)))
    centroids = np.array(
        [
            points[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in sorted(set(cluster_ids))
        ]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), cluster_ids]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert assigned_distances.sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()


def complaint_topics(results: list[tuple], data_dir: str) -> None:
    expected = database(data_dir).sql(
        """SELECT airline, count(DISTINCT text), 1::DOUBLE FROM feedback
           WHERE airline_sentiment = 'negative' AND text IS NOT NULL GROUP BY airline"""
    )
    complaint_counts, shares = Counter(), Counter()
    for topic, words, airline, count, share in results:
        assert bool(words) == (topic is not None)
        complaint_counts[airline] += count
        shares[airline] += share
    assert_rows_equal(
        [(airline, complaint_counts[airline], shares[airline]) for airline in shares],
        expected,
    )
