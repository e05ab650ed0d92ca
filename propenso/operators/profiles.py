"""Build JSON dataset profiles and measure drift against a baseline profile."""

from collections import ChainMap, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame

from propenso.functions.sql import is_in, literal, quoted
from propenso.operators.histograms import (
    ABOVE,
    BELOW,
    MISSING,
    Buckets,
    bin_edges_by_column,
)
from propenso.operators.statistics import STATISTICS, describe
from propenso.runtime import (
    aggregate,
    run_concurrently,
    group_keys_by_value,
    create_local_dataframe,
)

SECTIONS = ("features", "predictors")
# A profile lists every category, so use a frequency table for higher-cardinality columns.
MAX_DOCUMENT_BUCKETS = 100_000
# Lower bound on bucket proportions, which keeps the logarithm in the PSI finite.
MIN_SHARE = 0.0001
_EMPTY_STATISTICS = dict.fromkeys(STATISTICS) | {"nulls": 0, "cnt": 0}

# Row counts by column and bucket.
Counts = dict[str, dict[str, int]]


@dataclass(frozen=True)
class ColumnRoles:
    """The columns to profile and their roles. `predictors` holds the target or its prediction."""

    features: Sequence[str]
    predictors: Sequence[str]
    categorical: Sequence[str]
    category_labels: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [*self.features, *self.predictors]

    @property
    def continuous(self) -> list[str]:
        return [column for column in self.columns if column not in self.categorical]

    def label(self, column: str, category: str) -> str:
        """Return a category's display label, defaulting to the category itself."""
        return self.category_labels.get(column, {}).get(category, category)


@dataclass(frozen=True)
class Profile:
    """A profile document containing `num_rows` and one entry per column, grouped by section."""

    document: dict

    @classmethod
    def of(
        cls,
        df: DataFrame,
        roles: ColumnRoles,
        baseline: "Profile | None" = None,
        max_buckets: int = MAX_DOCUMENT_BUCKETS,
    ) -> "Profile":
        """Profile a DataFrame in two scans.

        With a baseline, histograms reuse its edges and count out-of-range values as `below` and
        `above`. Raises ValueError if non-empty bins and categories together exceed `max_buckets`.
        """

        def compute_stats() -> dict[str, dict]:
            summary = (
                describe(df, roles.continuous).collect() if roles.continuous else []
            )
            return {
                row.column_name: {name: row[name] for name in STATISTICS}
                for row in summary
            }

        if baseline:
            buckets = _buckets_for(df, roles, baseline, {})
            stats, [counts] = run_concurrently(
                df.sparkSession,
                compute_stats,
                lambda: _collect_counts(df, buckets, max_buckets),
            )
        else:
            stats = compute_stats()
            buckets = _buckets_for(df, roles, baseline, stats)
            [counts] = _collect_counts(df, buckets, max_buckets)
        return cls(
            _build_profile_document(roles, buckets, stats, counts, bool(baseline))
        )

    @classmethod
    def of_groups(
        cls,
        df: DataFrame,
        group_col: str,
        roles: ColumnRoles,
        baselines: Mapping[int, "Profile | None"],
        max_buckets: int = MAX_DOCUMENT_BUCKETS,
    ) -> dict[int, "Profile"]:
        """Build a profile, as in `of`, for each value of `group_col` that is a key of `baselines`.

        One scan computes all groups' statistics. Groups with the same edges are counted together.
        """
        stats = {
            gid: dict.fromkeys(roles.continuous, _EMPTY_STATISTICS) for gid in baselines
        }
        df = df.filter(is_in(quoted(group_col), list(baselines)))
        for row in (
            describe(df, roles.continuous, [group_col]).collect()
            if roles.continuous
            else []
        ):
            stats[row[group_col]][row.column_name] = {
                name: row[name] for name in STATISTICS
            }
        group_buckets = {
            gid: _buckets_for(df, roles, baselines[gid], stats[gid])
            for gid in baselines
        }

        def profile_groups(
            buckets: Buckets, group_ids: list[int]
        ) -> dict[int, "Profile"]:
            batch_df = df.filter(is_in(quoted(group_col), group_ids))
            group_counts = zip(
                group_ids,
                _collect_counts(batch_df, buckets, max_buckets, group_col, group_ids),
            )
            return {
                gid: cls(
                    _build_profile_document(
                        roles, buckets, stats[gid], counts, bool(baselines[gid])
                    )
                )
                for gid, counts in group_counts
            }

        jobs = (
            partial(profile_groups, *batch)
            for batch in group_keys_by_value(group_buckets)
        )
        return dict(ChainMap(*run_concurrently(df.sparkSession, *jobs)))

    @classmethod
    def of_run(
        cls,
        features: DataFrame,
        predictions: DataFrame,
        roles: ColumnRoles,
        baseline: "Profile | None",
    ) -> "Profile":
        """Profile features and predictions separately to avoid a join, then merge the results."""
        input_profile, output_profile = run_concurrently(
            features.sparkSession,
            lambda: cls.of(features, replace(roles, predictors=[]), baseline),
            lambda: cls.of(predictions, replace(roles, features=[]), baseline),
        )
        return cls(
            input_profile.document
            | {"predictors": output_profile.document["predictors"]}
        )

    @classmethod
    def checked(cls, document: dict) -> "Profile":
        """Load an external profile document, validating that it can be used as a baseline."""
        profile = cls(document)
        try:
            roles = profile.roles()
            buckets = profile.buckets()
            counts = [*profile.bucket_counts()]
        except (AttributeError, KeyError, TypeError) as error:
            raise ValueError(f"not a profile document: {error!r}") from error
        if not (roles.features and roles.predictors and counts):
            raise ValueError("the profile lacks features, predictors or rows")
        if roles.categorical != buckets.categorical:
            raise ValueError("the profile lacks the labels of a categorical column")
        return profile

    @property
    def num_rows(self) -> int:
        return self.document["num_rows"]

    def entries(
        self, sections: Sequence[str] = SECTIONS
    ) -> Iterator[tuple[str, str, dict]]:
        """Yield each column's name, section and entry."""
        for section in sections:
            for column, entry in self.document[section].items():
                yield column, section, entry

    def roles(self) -> ColumnRoles:
        """Return the column roles used to build this profile."""
        labels = {
            c: e["category_labels"]
            for c, _, e in self.entries()
            if "category_labels" in e
        }
        features, predictors = (list(self.document[section]) for section in SECTIONS)
        return ColumnRoles(features, predictors, list(labels), labels)

    def buckets(self, sections: Sequence[str] = SECTIONS) -> Buckets:
        """Return this profile's bucket definitions for binning other datasets."""
        edges, categorical = {}, []
        for column, _, entry in self.entries(sections):
            if entry["type"] == "categorical":
                categorical.append(column)
            else:
                edges[column] = entry["statistics"]["histogram"]["edges"]
        return Buckets(edges, categorical)

    def bucket_counts(self) -> Iterator[tuple[str, str, int]]:
        """Yield (column, bucket, count) for every non-empty bucket."""
        for column, _, entry in self.entries():
            if histogram := entry["statistics"].get("histogram"):
                counts = {
                    str(bin_id): n for bin_id, n in enumerate(histogram["values"], 1)
                }
                counts |= {side: histogram.get(side, 0) for side in (BELOW, ABOVE)}
            else:
                counts = dict(entry["statistics"]["frequency"])
            counts[MISSING] = self.num_rows - sum(counts.values())
            yield from ((column, bucket, n) for bucket, n in counts.items() if n)


def count_by_baseline_bins(df: DataFrame, baseline: Profile) -> DataFrame:
    """Count rows by `column_name` and baseline `bucket`, and add each column's `section`."""
    predictors = literal(list(baseline.document["predictors"]))
    section_expr = (
        f"if(array_contains({predictors}, column_name), 'predictors', 'features')"
    )
    counts = baseline.buckets().count(df)
    return counts.selectExpr(
        "column_name", "bucket", f"{section_expr} AS section", "row_count"
    )


def stability_index(df: DataFrame, baseline: Profile, by: Sequence[str]) -> DataFrame:
    """Compute the population stability index (`psi`) and `row_count` per group and feature."""
    keys = [*by, "column_name"]
    min_share = literal(MIN_SHARE)
    baseline_shares = defaultdict(dict)
    for column, bucket, count in baseline.bucket_counts():
        baseline_shares[column][bucket] = max(count / baseline.num_rows, MIN_SHARE)
    expected_df = create_local_dataframe(
        df.sparkSession,
        baseline_shares.items(),
        "column_name string, expected map<string, double>",
    ).hint("broadcast")

    def psi_term(actual: str, expected: str) -> str:
        return f"({actual} - {expected}) * ln({actual} / {expected})"

    group_size = f"sum(row_count) OVER (PARTITION BY {', '.join(map(quoted, keys))})"
    counts = baseline.buckets(["features"]).count(df, by)
    shares_df = counts.join(expected_df, "column_name", "left").selectExpr(
        *map(quoted, keys),
        "row_count",
        "if(map_contains_key(expected, bucket), bucket, NULL) AS expected_bucket",
        f"coalesce(try_element_at(expected, bucket), {min_share}) AS wanted",
        f"greatest(row_count / {group_size}, {min_share}) AS actual",
    )
    observed_df = aggregate(
        shares_df,
        keys,
        row_count="sum(row_count)",
        seen="collect_list(expected_bucket)",
        psi=f"sum({psi_term('actual', 'wanted')})",
    )
    unobserved = "map_values(map_filter(expected, (bucket, _) -> NOT array_contains(seen, bucket)))"
    psi = f"aggregate({unobserved}, psi, (total, share) -> total + {psi_term(min_share, 'share')})"
    return observed_df.join(expected_df, "column_name", "left").selectExpr(
        *map(quoted, keys), "row_count", f"{psi} AS psi"
    )


def _buckets_for(
    df: DataFrame,
    roles: ColumnRoles,
    baseline: Profile | None,
    stats: Mapping[str, dict],
) -> Buckets:
    """Return the baseline's bins if given, otherwise derive bins from each column's min and max."""
    categorical = [column for column in roles.columns if column in roles.categorical]
    if baseline:
        baseline_edges = baseline.buckets().edges
        return Buckets(
            {column: baseline_edges[column] for column in roles.continuous}, categorical
        )
    bounds = {c: (stats[c]["min"], stats[c]["max"]) for c in roles.continuous}
    return Buckets(bin_edges_by_column(df, bounds), categorical)


def _collect_counts(
    df: DataFrame,
    buckets: Buckets,
    limit: int,
    group_col: str = "",
    group_ids: Sequence[int] = (0,),
) -> list[Counts]:
    """Collect bucket counts for each of `group_ids`, or for all rows if `group_col` is empty."""
    rows = (
        buckets.count(df, [group_col] if group_col else [])
        .limit(limit * len(group_ids) + 1)
        .collect()
    )
    counts = {gid: defaultdict(dict) for gid in group_ids}
    for row in sorted(rows):
        counts[row[group_col] if group_col else 0][row.column_name][
            row.bucket
        ] = row.row_count
    if any(
        sum(map(len, group_counts.values())) > limit for group_counts in counts.values()
    ):
        raise ValueError(
            f"{', '.join(buckets.categorical)} have too many categories for a profile document; "
            "use a frequency table for such columns"
        )
    return list(counts.values())


def _build_profile_document(
    roles: ColumnRoles,
    buckets: Buckets,
    stats: Mapping[str, dict],
    counts: Counts,
    open_ended: bool,
) -> dict:
    def build_entry(column: str) -> dict:
        if column in buckets.categorical:
            return _categorical_entry(column, counts[column], roles)
        edges = buckets.edges[column]
        return _continuous_entry(stats[column], edges, counts[column], open_ended)

    return {
        "num_rows": sum(counts[roles.columns[0]].values()),
        "features": {column: build_entry(column) for column in roles.features},
        "predictors": {column: build_entry(column) for column in roles.predictors},
    }


def _continuous_entry(
    stats: dict, edges: Sequence[float], counts: Mapping[str, int], open_ended: bool
) -> dict:
    histogram = {
        "edges": list(edges),
        "values": [counts.get(str(bin_id), 0) for bin_id in range(1, len(edges))],
    }
    if open_ended:
        histogram |= {side: counts.get(side, 0) for side in (BELOW, ABOVE)}
    reported_stats = {
        name: value for name, value in stats.items() if name != "nulls" or value
    }
    return {
        "type": "continuous",
        "group": "default",
        "statistics": reported_stats | {"histogram": histogram},
    }


def _categorical_entry(
    column: str, counts: Mapping[str, int], roles: ColumnRoles
) -> dict:
    frequency = {
        category: count for category, count in counts.items() if category != MISSING
    }
    return {
        "type": "categorical",
        "group": "default",
        "category_dictionary": {category: category for category in frequency},
        "category_labels": {
            category: roles.label(column, category) for category in frequency
        },
        "ordinal": False,
        "statistics": {"frequency": frequency},
    }
