"""Compare estimates with exact results, using the largest sample to exceed sketch capacity."""

from itertools import combinations

import pytest

from hubweave.estimates import screening, sizing, sql
from tests.samples import make_addon, hub_domain
from tests.support import run_sql, get_sample_data_dir


@pytest.fixture(params=["large", "messy"])
def data_dir(request, messy_dir):
    return get_sample_data_dir("sf0.1") if request.param == "large" else messy_dir


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = {
        tenant: counts
        for tenant, *counts in run_sql(data_dir, sql.DISTINCT_PER_TENANT)[1]
    }
    estimates = sizing.approx_distinct_per_tenant(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for tenant, row_count, *distinct_counts in estimates:
        assert row_count == exact[tenant][0]
        assert distinct_counts == pytest.approx(exact[tenant][1:], rel=0.05, abs=2)


def test_overlaps_are_within_three_percent_of_the_union(spark, data_dir):
    sets = {label: set(names) for label, names in run_sql(data_dir, sql.NAME_SETS)[1]}
    estimates = sizing.approx_name_overlap(spark, data_dir).collect()
    assert [row[:2] for row in estimates] == list(combinations(sorted(sets), 2))
    for left, right, *sizes in estimates:
        union_size = len(sets[left] | sets[right])
        intersection_size = len(sets[left] & sets[right])
        assert sizes == pytest.approx(
            [union_size, intersection_size], abs=max(3, 0.03 * union_size)
        )


def test_quantiles_are_actual_prices_within_one_percent_rank_error(spark, data_dir):
    exact = dict(run_sql(data_dir, sql.PRICES_PER_TENANT)[1])
    estimates = sizing.approx_price_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(exact)
    for tenant, percentile, count, estimate in estimates:
        prices = exact[tenant]
        assert count == len(prices) and estimate in prices
        assert (
            100 * sum(price < estimate for price in prices) <= (percentile + 1) * count
        )
        assert (
            100 * sum(price <= estimate for price in prices) >= (percentile - 1) * count
        )


def test_finds_all_heavy_hitters_and_no_infrequent_keys(spark, data_dir):
    exact = {row[:2]: row[2:] for row in run_sql(data_dir, sql.KEY_FREQUENCIES)[1]}
    estimates = {
        row[:2]: row[2:] for row in sizing.approx_heavy_keys(spark, data_dir).collect()
    }
    assert {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    } <= estimates.keys()
    for key, (estimate, reported_total) in estimates.items():
        count, total = exact[key]
        assert reported_total == total and count >= 0.005 * total
        assert estimate == pytest.approx(count, abs=0.005 * total)


def test_domain_screen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    is_known = dict(run_sql(data_dir, sql.KNOWN_ADDON_NAMES)[1])
    screened = screening.approx_known_domain_screen(spark, data_dir).collect()
    assert sorted(name for name, _ in screened) == sorted(is_known)
    assert all(maybe_known for name, maybe_known in screened if is_known[name])
    false_positive_flags = [
        maybe_known for name, maybe_known in screened if not is_known[name]
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_hub_with_only_null_domain_names_has_no_matches(spark, deliver):
    data_dir = deliver(
        a_user_products=[make_addon("u", "A.example")], hub_domain=[hub_domain(1, None)]
    )
    assert screening.approx_known_domain_screen(spark, data_dir).collect() == [
        ("a.example", False)
    ]
    sizes = {
        row[:2]: row[2:]
        for row in sizing.approx_name_overlap(spark, data_dir).collect()
    }
    assert (sizes["a_addons", "hub"], sizes["a_base", "hub"]) == ((1, 0), (0, 0))
