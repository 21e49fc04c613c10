from tallymill.operators.hierarchy import build_ancestor_chains, compute_node_positions
from tallymill.plans import ledger
from tests.support import collect_by_key


def links(spark, parents: dict):
    return spark.createDataFrame(
        [("unit", *edge) for edge in parents.items()],
        "dimension string, node_id long, parent_id long",
    )


def test_supports_arbitrary_depth(spark):
    positions = collect_by_key(
        compute_node_positions(
            build_ancestor_chains(links(spark, {node: node - 1 for node in range(300)}))
        ),
        "node_id",
        "root_id depth path",
    )
    assert positions == {
        node: (0, node, "/".join(map(str, range(node + 1)))) for node in range(300)
    }


def test_cycle_members_and_their_descendants_have_no_root(spark):
    cycle = {node: (node + 1) % 37 for node in range(37)}
    chains_df = build_ancestor_chains(
        links(spark, cycle | {100: 5, 101: 101, 102: None, 103: 102})
    )
    positions = collect_by_key(
        compute_node_positions(chains_df), "node_id", "has_loop path"
    )
    assert positions == dict.fromkeys([*cycle, 100, 101], (True, None)) | {
        102: (False, "102"),
        103: (False, "102/103"),
    }
    assert sorted(collect_by_key(chains_df, "node_id", "chain")[100]) == [*cycle, 100]


def test_consolidation_does_not_double_count_cycle_members(spark, company):
    for unit_id, parent_id in {1001: 1002, 1002: 1001, 1003: 1002}.items():
        company.add(
            "org_units",
            unit_id=unit_id,
            kind="subsidiary",
            unit_name="Entity",
            parent_id=parent_id,
        )
        company.post(
            "2026-04", "1100", "4000", 10 ** (unit_id - 1001), subsidiary_id=unit_id
        )
    totals = collect_by_key(
        ledger.subsidiary_consolidation(spark, company.save()),
        "subsidiary_id",
        "reporting_entities revenue",
    )
    assert totals == {1001: (3, 111), 1002: (3, 111), 1003: (1, 100)}
