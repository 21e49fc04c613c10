"""Map accounts to financial statement line items. This runs on the chart of accounts, never on ledger lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import (
    expand_struct_once,
    first_match,
    literal_struct_array,
    alias_columns,
)
from tallymill.functions.text import contains_any
from tallymill.operators.intervals import match_values_to_ranges
from tallymill.operators.series import union_all
from tallymill.policy import (
    BS_SECTIONS,
    INCOME_TAX,
    INTEREST_EXPENSE,
    INTEREST_INCOME,
    PL_SECTIONS,
    STANDARD_POLICY,
    UNMAPPED,
    AccountOverride,
    AccountRange,
    AccountingPolicy,
)
from tallymill.runtime.scratch import materialize
from tallymill.sources.extracts import read_file

ADDBACKS = ("depreciation", "amortization", "stock_compensation", "net_interest", "tax")
RULES_SCHEMA = "priority bigint, account_number string, low int, high int, section string, line_item string"


def parse_account_code() -> Column:
    """Extract the first four digits of ``account_number``: ``4010-01``, ``40100`` and ``R4010`` all yield 4010."""
    return F.expr(
        "try_cast(left(regexp_replace(account_number, '[^0-9]', ''), 4) AS int)"
    )


def section_order() -> Column:
    """Return the 1-based sort order of ``section`` in the financial statements."""
    return F.array_position(F.lit([*PL_SECTIONS, *BS_SECTIONS]), F.col("section")).cast(
        "int"
    )


def _rule_classification(rule: AccountRange | AccountOverride) -> dict[str, str]:
    return {
        "section": rule.section,
        "line_item": rule.line_item,
        "statement": "PL" if rule.section in PL_SECTIONS else "BS",
    }


def classify_accounts(
    accounts: DataFrame, policy: AccountingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``code``, ``section``, ``line_item`` and ``statement`` (``PL``, ``BS`` or null) by account number.

    Exact overrides take precedence over ranges, and the first matching range applies. Unmatched accounts go to
    the ``Unmapped`` section, with the account name as the line item. The policy's few inline rules are embedded
    in the query plan as literals; if ``rules_table`` is set, all rules are applied with joins instead.
    """
    if policy.rules_table:
        return materialize(
            _apply_matched_rule(
                with_best_matching_rule(
                    accounts, build_mapping_rules(accounts.sparkSession, policy)
                )
            )
        )
    schema = "struct<section string, line_item string, statement string>"
    overrides = literal_struct_array(
        [
            (rule.account_number, _rule_classification(rule))
            for rule in policy.overrides
        ],
        number="string",
        line=schema,
    )
    ranges = literal_struct_array(
        [(rule.low, rule.high, _rule_classification(rule)) for rule in policy.ranges],
        low="int",
        high="int",
        line=schema,
    )
    classification = F.coalesce(
        first_match(
            overrides, lambda rule: rule.number == F.col("account_number")
        ).line,
        first_match(
            ranges, lambda rule: F.col("code").between(rule.low, rule.high)
        ).line,
        F.expr(
            f"struct('{UNMAPPED}' AS section, account_name AS line_item, string(NULL) AS statement)"
        ),
    )
    return accounts.withColumn("code", parse_account_code()).select(
        "*", expand_struct_once(classification)
    )


def build_mapping_rules(spark: SparkSession, policy: AccountingPolicy) -> DataFrame:
    """Return all of a policy's rules as one struct column, ``rule``, that sorts in order of precedence.

    The order is: policy overrides, exact rules from the table, ranges from the table, then policy ranges. A table row
    (see ``RULES_SCHEMA``) is an exact rule if it has an ``account_number``, and lower ``priority`` values come first.
    """
    policy_rows = [
        (0, i, rule.account_number, None, None, *rule[1:])
        for i, rule in enumerate(policy.overrides, 1)
    ]
    policy_rows += [(3, i, None, *rule) for i, rule in enumerate(policy.ranges, 1)]
    column_types = dict(column.split() for column in RULES_SCHEMA.split(", "))
    rules = spark.range(0, 1, 1, 1).select(
        F.inline(literal_struct_array(policy_rows, tier="int", **column_types))
    )
    if policy.rules_table:
        table = read_file(spark, policy.rules_table, RULES_SCHEMA)
        is_complete = F.expr(
            "priority IS NOT NULL AND line_item IS NOT NULL AND nvl2(account_number, true, low <= high)"
        )
        is_valid = is_complete & F.col("section").isin(*PL_SECTIONS, *BS_SECTIONS)
        if invalid := table.filter(~is_valid.eqNullSafe(True)).first():
            raise ValueError(
                f"a rule needs a priority, a number or range, a known section and a line: {invalid}"
            )
        rules = union_all(
            rules,
            table.distinct().withColumn(
                "tier", F.expr("IF(account_number IS NULL, 2, 1)")
            ),
        )
    return rules.select(F.struct("tier", *column_types).alias("rule"))


def with_best_matching_rule(accounts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each account's ``code`` and its highest-precedence ``rule`` from ``build_mapping_rules``, or null if none."""
    with_code = accounts.withColumn("code", parse_account_code())
    rules = rules.select("rule", "rule.*")
    exact = (
        rules.filter("account_number IS NOT NULL")
        .groupBy("account_number")
        .agg(*alias_columns(exact="min(rule)"))
    )
    range_matches = match_values_to_ranges(
        with_code, "code", rules.filter("account_number IS NULL"), "rule"
    )
    joined = with_code.join(exact, "account_number", "left").join(
        range_matches, "code", "left"
    )
    return joined.select(*with_code.columns, *alias_columns(rule="nvl(exact, rule)"))


def _apply_matched_rule(accounts: DataFrame) -> DataFrame:
    statement = F.when(F.col("rule.section").isin(*PL_SECTIONS), "PL").when(
        F.isnotnull("rule"), "BS"
    )
    line_cols = alias_columns(
        section=f"nvl(rule.section, '{UNMAPPED}')",
        line_item="nvl(rule.line_item, account_name)",
    )
    return accounts.select("*", *line_cols, *alias_columns(statement=statement)).drop(
        "rule"
    )


def addback(policy: AccountingPolicy = STANDARD_POLICY) -> Column:
    """Return the EBITDA add-back category of a classified account: one of ``ADDBACKS``, or null.

    Only the first match applies, which prevents double counting. Balance sheet accounts are excluded,
    even though names such as "Accumulated depreciation" would match.
    """
    category = (
        F.when(contains_any("account_name", policy.depreciation_names), "depreciation")
        .when(contains_any("account_name", policy.amortization_names), "amortization")
        .when(
            contains_any("account_name", policy.stock_compensation_names),
            "stock_compensation",
        )
        .when(
            F.col("line_item").isin(INTEREST_INCOME, INTEREST_EXPENSE), "net_interest"
        )
        .when(F.col("section") == INCOME_TAX, "tax")
    )
    return F.when(F.expr("statement = 'PL'"), category)
