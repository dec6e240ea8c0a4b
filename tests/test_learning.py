"""Evaluate model accuracy on held-out rows."""

import random
import string
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import mean

import numpy as np
import pytest

from hubweave.learning import linkage
from hubweave.learning.linkage import learn_customer_linkage, link_parties
from hubweave.learning.scores import learn_account_closure, learn_customer_channel
from hubweave.operators import blocking
from hubweave.sources.feeds import Feeds
from tests.samples import account, client
from tests.support import get_sample_data_dir


def compute_auc(scored_rows):
    """Return the ROC AUC of the closure risk scores, counting ties as 0.5."""
    negatives = sorted(row.risk for row in scored_rows if not row.closed)
    positives = [row.risk for row in scored_rows if row.closed]
    return (
        mean(bisect_left(negatives, r) + bisect_right(negatives, r) for r in positives)
        / 2
        / len(negatives)
    )


def test_closure_risk_ranks_accounts_and_is_calibrated(spark, caplog):
    scored_rows = learn_account_closure(spark, get_sample_data_dir("sf0.01")).collect()
    assert len({row[:2] for row in scored_rows}) == len(scored_rows) > 1500
    assert all(0 <= row.risk <= 1 for row in scored_rows)
    assert compute_auc(scored_rows) >= 0.66 and "not converged" not in caplog.text
    assert mean(r.risk for r in scored_rows) == pytest.approx(
        mean(r.closed for r in scored_rows), abs=0.03
    )


def test_closure_scores_have_no_label_leakage(spark, deliver):
    # Each account has a unique reseller and a random label, so only leakage could raise the AUC.
    rng = random.Random(1)
    users = [
        account(f"{i}", reseller=f"R{i}", acct_status=rng.choice("AD"))
        for i in range(600)
    ]
    edge_cases = [
        account(None),
        account("", status="D"),
        account("replaced", status="I"),
        users[0],
    ]
    scored_rows = learn_account_closure(
        spark, deliver(a_users=users + edge_cases)
    ).collect()
    assert len(scored_rows) == len(users)
    assert compute_auc(scored_rows) < 0.58


def test_closure_fit_logs_non_convergence(spark, caplog):
    learn_account_closure(spark, get_sample_data_dir("sf0.001"), max_iterations=1)
    assert "has not converged after 1 iterations" in caplog.text


def test_channel_predictions_beat_majority_class_baseline(spark):
    predictions = learn_customer_channel(spark, get_sample_data_dir("sf0.01")).collect()
    labelled = [row for row in predictions if row.label]
    baseline_accuracy = max(Counter(row.label for row in labelled).values()) / len(
        labelled
    )
    assert {row.predicted for row in predictions} == {"retail", "oem", "reseller"}
    assert (
        mean(row.predicted == row.label for row in labelled) >= baseline_accuracy + 0.12
    )


def test_channels_are_predicted_with_minimal_training_data(spark, deliver):
    customers = [
        client("known", channel="partner2"),
        client("known", channel="other"),
        client("torn", channel="retail"),
        client("torn", channel="bundle"),
        client("unknown"),
        client(""),
    ]
    predictions = learn_customer_channel(
        spark, deliver(b_customers=customers)
    ).collect()
    labels = {row.customer: row.label for row in predictions}
    assert labels == {"known": "reseller", "torn": None, "unknown": None}
    assert all(row.predicted for row in predictions)


def make_party_tables(count, placeholders):
    """Return synthetic tables where the first third of `count` parties appear in both feeds.

    Some matching records have typos or missing or changed fields. About a third of all parties
    use the values in `placeholders`.
    """
    rng = random.Random(2)

    def random_word(alphabet=string.ascii_lowercase):
        return "".join(rng.choices(alphabet, k=9))

    def make_party():
        shared = {
            "email": f"{random_word()}@example.test",
            "phone": random_word(string.digits),
        }
        shared |= {"zip": str(rng.randrange(200)), "country": rng.choice("XY")}
        shared |= placeholders if rng.random() < 1 / 3 else {}
        return shared, random_word(), random_word(), random_word(), random_word()

    users, customers = [], []
    for i in range(count):
        shared, company, first, last, street = make_party()
        names = {"company": company, "fname": first, "lname": last}
        users.append(account(f"{i}", add1=street, **names, **shared))
        if i >= count // 3:
            shared, company, first, last, street = make_party()
        elif i % 3 == 0:
            shared, company = shared | {"email": None}, company[1:].upper()
        elif i % 3 == 1:
            shared, street = (
                shared | {"phone": random_word(string.digits)},
                random_word(),
            )
        contact = f"{first} M. {last}"
        customers.append(
            client(f"{i}", name=company, contact=contact, address1=street, **shared)
        )
    return {
        "a_users": [*users, users[0], account("blank")],
        "b_customers": [*customers, client("blank too")],
    }


EMAIL_PLACEHOLDER = {"email": "unknown@example.test"}
RESELLER_PLACEHOLDERS = EMAIL_PLACEHOLDER | {
    "phone": "555 0100",
    "fax": "555 0199",
    "zip": "7",
    "city": "C",
    "state": "S",
}


@pytest.mark.parametrize(
    ("count", "placeholders"),
    [
        (900, EMAIL_PLACEHOLDER),
        (900, EMAIL_PLACEHOLDER | {"phone": "000 0000"}),
        (9000, RESELLER_PLACEHOLDERS),
    ],
    ids=["email", "email and phone", "all of a reseller's details"],
)
def test_linkage_matches_parties_despite_changes_and_placeholders(
    spark, deliver, count, placeholders
):
    feeds = Feeds.from_folder(spark, deliver(**make_party_tables(count, placeholders)))
    candidates = link_parties(feeds, min_probability=0).collect()
    assert len(candidates) < 2 * count and all(0 <= row[-1] <= 1 for row in candidates)

    matches = [row for row in candidates if row.match_probability >= 0.5]
    true_positives = sum(
        row.userid == row.customer and int(row.userid) < count // 3 for row in matches
    )
    assert true_positives >= 0.98 * (count // 3) and true_positives >= 0.98 * len(
        matches
    )


def test_linkage_uses_every_contact_field_and_logs_non_convergence(
    spark, deliver, caplog
):
    def make_details(number):
        return {"fax": f"555{number:04}", "state": f"S{number}"}

    tables = make_party_tables(300, {})
    users = tables["a_users"]
    customers = tables["b_customers"]
    for i, (user, customer) in enumerate(
        zip(users[:100], customers[:100], strict=True)
    ):
        user |= make_details(i) | {"add2": f"floor {i}"}
        customer |= make_details(i) | {
            "address2": f"floor {i}",
            "contact": user["fname"] + user["lname"],
        }

    name = {"fname": "First Middle", "lname": "Last"}
    users.append(
        account(
            "u",
            add1="x",
            add2="attic",
            zip="a",
            company="a",
            **name,
            **make_details(777),
        )
    )
    baseline = {
        "address1": "x",
        "address2": "attic",
        "zip": "b",
        "name": "b",
        **make_details(777),
    }
    baseline["contact"] = "First Middle Last"
    changes = {
        "fax": "999 9999",
        "address2": "hut",
        "state": "X",
        "contact": "First Other Last",
    }
    customers.append(client("unchanged", **baseline))
    customers += [
        client(field, **baseline | {field: value}) for field, value in changes.items()
    ]
    links_df = link_parties(
        Feeds.from_folder(spark, deliver(**tables)), 0, max_iterations=1
    )
    probabilities = dict(
        links_df.filter("userid = 'u'")
        .select("customer", "match_probability")
        .collect()
    )
    assert all(probabilities[field] < probabilities["unchanged"] for field in changes)
    assert "has not converged after 1 iterations" in caplog.text


def make_skewed_party_tables(block_size):
    """Return synthetic tables with three large blocks of `block_size` profiles per feed."""
    rng = random.Random(3)
    tables = make_party_tables(900, {})

    def random_word():
        return "".join(rng.choices(string.ascii_lowercase, k=9))

    def add_pair(key, block_id, user_fields, customer_fields):
        shared = {"email": f"{block_id * 5}@example.test", "phone": block_id * 9}
        user_fields = dict(
            zip(["company", "add1", "add2", "lname"], user_fields, strict=True)
        )
        customer_fields = dict(
            zip(
                ["name", "address1", "address2", "contact"],
                customer_fields,
                strict=True,
            )
        )
        tables["a_users"].append(account(key, fname=None, **user_fields, **shared))
        tables["b_customers"].append(client(key, **customer_fields, **shared))

    add_pair("firm", "1", *[("firm", None, None, None)] * 2)
    original_fields = random_word(), random_word(), None, random_word()
    add_pair(
        "typos", "2", original_fields, [text and text[1:] for text in original_fields]
    )
    for i in range(block_size - 1):
        add_pair(f"colleague {i}", "1", *[("firm", None, None, random_word())] * 2)
        add_pair(
            f"client {i}",
            "2",
            *[(random_word(), random_word(), None, random_word())] * 2,
        )
    for i in range(block_size):
        add_pair(
            f"office {i}",
            "3",
            ("chain", None, random_word(), "boss"),
            ("chain", None, random_word(), None),
        )
    return tables


@pytest.mark.parametrize("size", [blocking.CROWD, blocking.CROWD + 1])
def test_linkage_finds_matches_in_large_blocks(spark, deliver, size):
    links_df = learn_customer_linkage(spark, deliver(**make_skewed_party_tables(size)))
    actual = {(row.userid, row.customer) for row in links_df.collect()}
    expected = {
        (f"office {i}", f"office {j}") for i in range(size) for j in range(size)
    }
    expected |= {("firm", "firm"), ("typos", "typos")}
    assert len(expected & actual) == len(expected)
    assert all(
        userid == customer
        for userid, customer in actual
        if userid.startswith(("client", "typos"))
    )


def test_oversized_block_search_matches_all_pairs_comparison(
    spark, deliver, monkeypatch
):
    # With these weights, one high-frequency match outweighs one mismatched field, but not three.
    weights = np.tile([0.0, 1.0, -0.5, 0.0], (len(linkage.FIELDS), 1))
    monkeypatch.setattr(
        linkage, "fit_linkage", lambda *_: linkage.LinkageModel(-2.0, weights)
    )
    data_dir = deliver(**make_skewed_party_tables(40))
    search_matches = sorted(learn_customer_linkage(spark, data_dir).collect())
    monkeypatch.setattr(blocking, "CROWD", 40)
    assert search_matches == sorted(learn_customer_linkage(spark, data_dir).collect())
    assert ("colleague 0", "colleague 1") in {
        (row.userid, row.customer) for row in search_matches
    }


def test_linkage_handles_empty_feeds(spark, deliver):
    assert learn_customer_linkage(spark, deliver()).count() == 0
