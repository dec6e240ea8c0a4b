import random
from collections import Counter, defaultdict

from hubweave.operators.graph import connected_components, hop_distances
from tests.support import bag, create_df

MEMBERSHIP_SCHEMA = "member bigint, tie string"


def distances_by_brute_force(memberships, sources):
    members_by_key = defaultdict(set)
    for member, link_key in memberships:
        if member is not None and link_key is not None:
            members_by_key[link_key].add(member)
    distances, frontier, hops = {}, set(sources), 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        adjacent_groups = [
            group for group in members_by_key.values() if group & frontier
        ]
        frontier, hops = set().union(*adjacent_groups) - distances.keys(), hops + 1
    return distances


def components_by_brute_force(memberships):
    unvisited = {member for member, _ in memberships} - {None}
    while unvisited:
        component = distances_by_brute_force(memberships, [unvisited.pop()]).keys()
        unvisited -= component
        if len(component) > 1:
            yield from (
                (member, min(component), len(component)) for member in component
            )


def chain(members, prefix):
    return [
        (member, f"{prefix}{i + offset}")
        for i, member in enumerate(members)
        for offset in (0, 1)
    ]


def test_components_with_long_chain_hot_key_and_random_links(spark):
    rng = random.Random(5)
    memberships = chain(range(1000, 1200), "chain")
    memberships += [(member, "hot") for member in range(2000, 2300)]
    memberships += [
        (rng.randrange(-50, 150), f"t{rng.randrange(200)}") for _ in range(220)
    ]
    memberships += [
        (1, None),
        (2, None),
        (None, "hot"),
        (9000, "alone"),
        (9000, "alone"),
    ]

    components_df = connected_components(
        create_df(spark, MEMBERSHIP_SCHEMA, memberships), "member", "tie"
    )
    assert bag(components_df) == Counter(components_by_brute_force(memberships))


def test_components_with_salted_hot_key(spark, as_if_large):
    memberships = [(member, "hot") for member in range(100)] + chain(
        [99, 200, 201], "tail"
    )
    components_df = connected_components(
        create_df(spark, MEMBERSHIP_SCHEMA, memberships), "member", "tie"
    )
    assert bag(components_df) == Counter(components_by_brute_force(memberships))


def test_returns_no_components_without_shared_keys(spark):
    memberships_df = create_df(spark, MEMBERSHIP_SCHEMA, [(1, "a"), (2, "b")])
    assert connected_components(memberships_df, "member", "tie").count() == 0


def test_hop_distances_use_the_shortest_path_in_a_cycle(spark):
    memberships = chain([0, 1, 2, 3, 4, 5, 6, 0], "ring") * 2
    memberships += [
        (3, "branch"),
        (10, "branch"),
        (11, "branch"),
        (20, "far"),
        (21, "far"),
    ]
    memberships += [(0, None), (20, None)]
    sources_df = create_df(spark, "member bigint", [(0,), (0,), (99,)])

    distances_df = hop_distances(
        create_df(spark, MEMBERSHIP_SCHEMA, memberships), "member", "tie", sources_df
    )
    assert bag(distances_df) == Counter(
        distances_by_brute_force(memberships, [0, 99]).items()
    )
