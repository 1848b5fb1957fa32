"""Entity resolution for buyers whose tickets are spread over several accounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.names import name_key, tokenize_name
from tallygate.operators.components import connected_components, find_shared_links
from tallygate.operators.joins import skew_join
from tallygate.operators.ordered import with_rank
from tallygate.operators.validation import drop_null_rows
from tallygate.plans.tickets import count_barcodes_per_customer
from tallygate.sources.folders import materialize, workspace

# Below these lengths, a one-letter difference is more likely a different person than a typo.
_MIN_NAME_LETTERS = 9
_MIN_WORD_LETTERS = 3
# In a component with more people than this, names are so similar that a one-letter edit no longer indicates a typo.
_MAX_PEOPLE_PER_COMPONENT = 3


def _with_ticket_counts(
    accounts: DataFrame, orders: DataFrame, barcodes: DataFrame, how: str
) -> DataFrame:
    totals = count_barcodes_per_customer(
        drop_null_rows(orders, "customer_id"), barcodes
    ).toDF("customer_id", "tickets")
    return accounts.join(totals, "customer_id", how).fillna({"tickets": 0})


def find_duplicate_names(
    customers: DataFrame, orders: DataFrame, barcodes: DataFrame
) -> DataFrame:
    """Return the accounts that share a name with another account, ignoring case and whitespace."""
    names = customers.select(
        "customer_id", name_key("customer_name").alias("name_key")
    ).filter("name_key != ''")
    accounts = materialize(_with_ticket_counts(names, orders, barcodes, "left"))
    name_stats = accounts.groupBy("name_key").agg(
        F.count("*").alias("account_count"),
        F.min("customer_id").alias("first_customer_id"),
        F.sum("tickets").alias("name_tickets"),
    )
    return skew_join(
        accounts, name_stats.filter("account_count > 1"), ["name_key"]
    ).select(
        "customer_id",
        "name_key",
        "account_count",
        "first_customer_id",
        "tickets",
        "name_tickets",
    )


def _build_blocking_keys(names: DataFrame) -> DataFrame:
    """Hash the ``words`` of each ``node`` into blocking keys, so that similar names share at least one key.

    Names are similar if they differ in word order, in spacing, or by a typo within one word.
    Deleting one letter from either spelling of a word, or from both, undoes an insertion, deletion, substitution
    or transposition. Similar names can therefore be found with a group-by instead of a pairwise comparison.
    """
    exact_keys = names.selectExpr(
        "node",
        "explode(array(xxhash64(array_join(words, '')), xxhash64(sort_array(words)))) AS link",
    )
    # A sum of word hashes is order-independent, and a single word's hash can be subtracted from it.
    hash_sum_expr = "aggregate(words, 0L, (total, word) -> total + shiftright(xxhash64(word), 20)) AS all_words"
    deletion_keys = (
        names.filter(F.length(F.array_join("words", "")) >= _MIN_NAME_LETTERS)
        .selectExpr("node", "words", hash_sum_expr)
        .selectExpr("node", "all_words", "explode(words) AS word")
        .selectExpr(
            "node", "word", "all_words - shiftright(xxhash64(word), 20) AS other_words"
        )
        .selectExpr("*", "explode(sequence(1, length(word) + 1)) AS cut")
        .filter(f"length(word) - int(cut <= length(word)) >= {_MIN_WORD_LETTERS}")
        .selectExpr(
            "node", "xxhash64(other_words, overlay(word PLACING '' FROM cut FOR 1))"
        )
    )
    return exact_keys.union(deletion_keys)


def match_accounts(customers: DataFrame) -> DataFrame:
    """Add ``person_id``: the lowest id among the accounts matched to the same person.

    Connected components only yield candidates, since transitive matches can link Maria to Gary. A person is a
    canonical spelling plus those within one typo of it, and the most frequent spellings take priority. Names with the
    same words always match, and accounts without a name never do. A name is weak evidence, so treat a match as a lead.
    """
    with workspace(customers.sparkSession) as persist_result:
        # Names are small but expensive to process, so use more partitions than the input files would give.
        repartitioned = customers.repartition(
            customers.sparkSession.sparkContext.defaultParallelism, "customer_id"
        )
        names = repartitioned.select(
            F.col("customer_id").alias("node"),
            tokenize_name("customer_name").alias("words"),
        )
        names = materialize(names).filter("size(words) > 0")
        block_keys = _build_blocking_keys(names)
        candidates = connected_components(
            block_keys, materialize(find_shared_links(block_keys))
        ).join(names, "node")
        candidates = materialize(
            candidates.withColumn("spelling", F.array_join(F.sort_array("words"), " "))
        )
        spellings = candidates.groupBy("component", "spelling").agg(
            F.count("*").alias("accounts"),
            F.min("node").alias("node"),
            F.min_by(F.array_join("words", ""), "node").alias("letters"),
        )
        matched = skew_join(candidates, _assign_person_ids(spellings), ["spelling"])
        matched = persist_result(matched.selectExpr("node AS customer_id", "person_id"))
    person_id = F.coalesce("person_id", "customer_id")
    return customers.join(matched, "customer_id", "left").withColumn(
        "person_id", person_id
    )


def _assign_person_ids(spellings: DataFrame) -> DataFrame:
    """Map each ``spelling`` to a ``person_id``.

    Each pass clusters a component's most frequent unassigned spelling with those within one typo of it.
    """
    assigned = []
    for _ in range(_MAX_PEOPLE_PER_COMPONENT):
        precedence = F.struct(-F.col("accounts"), "node", "spelling", "letters")
        canonical = spellings.groupBy("component").agg(F.min(precedence).alias("head"))
        is_match = _is_one_typo_apart("spelling", "head.spelling") | _is_one_typo_apart(
            "letters", "head.letters"
        )
        compared = materialize(
            skew_join(spellings, canonical, ["component"]).withColumn(
                "is_alike", is_match
            )
        )
        assigned.append(
            compared.filter("is_alike").selectExpr(
                "spelling", "node", "head.node AS head"
            )
        )
        spellings = compared.filter("NOT is_alike").drop("head", "is_alike")
    members = reduce(
        DataFrame.union,
        assigned,
        spellings.selectExpr("spelling", "node", "node AS head"),
    )
    people = members.groupBy("head").agg(F.min("node").alias("person_id"))
    return skew_join(members, people, ["head"]).select("spelling", "person_id")


def _is_one_typo_apart(left: str, right: str) -> Column:
    """Check for an edit distance of at most one, or of two with the same letters, as in a transposition."""
    distance = F.levenshtein(left, right)
    return (distance <= 1) | (
        (distance == 2)
        & (F.sort_array(F.split(left, "")) == F.sort_array(F.split(right, "")))
    )


def rank_people(
    customers: DataFrame, orders: DataFrame, barcodes: DataFrame
) -> DataFrame:
    """Return every account with its matched person and that person's account count, tickets and rank.

    A buyer who is missing from the customer list is ranked as a person with a null name.
    """
    accounts = _with_ticket_counts(match_accounts(customers), orders, barcodes, "full")
    accounts = materialize(
        accounts.withColumn("person_id", F.coalesce("person_id", "customer_id"))
    )
    people = accounts.groupBy("person_id").agg(
        F.count("*").alias("account_count"), F.sum("tickets").alias("person_tickets")
    )
    ranked = with_rank(materialize(people), person_rank="person_tickets")
    return skew_join(accounts, ranked, ["person_id"]).select(
        "customer_id",
        "customer_name",
        "person_id",
        "account_count",
        "tickets",
        "person_tickets",
        "person_rank",
    )
