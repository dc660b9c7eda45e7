import random
from itertools import combinations

from spokehouse.llm.url_filter import ListedRule, MinedRule, classify_urls, mine_rules
from tests.builders import make_df, values

LISTED_RULES = [ListedRule("block", "test"), ListedRule("allow", "docs.test", "/en/")]


def make_labelled_urls(spark, rows):
    return make_df(spark, "url string, blocked boolean", rows)


def rules_by_brute_force(
    examples: list[tuple[str, frozenset, bool]], min_count: int
) -> dict[frozenset, int]:
    rules = {}
    for size in (1, 2, 3):
        for itemset in map(
            frozenset,
            combinations(
                frozenset().union(*(tokens for _, tokens, _ in examples)), size
            ),
        ):
            labels = [blocked for _, tokens, blocked in examples if itemset <= tokens]
            if sum(labels) >= max(min_count, 0.95 * len(labels)) and not any(
                rule < itemset for rule in rules
            ):
                rules[itemset] = sum(labels)
    return rules


def test_longest_listed_rule_takes_precedence_over_mined_rules(spark):
    expected = {
        "https://WWW.Docs.test/en/Bets?x=/y#z": (
            "www.docs.test",
            "/en/Bets",
            "docs.test/en/",
            "allow",
        ),
        "http://docs.test/EN/": ("docs.test", "/EN/", "test/", "block"),
        "http://mydocs.test/en/": ("mydocs.test", "/en/", "test/", "block"),
        "http://test/": ("test", "/", "test/", "block"),
        "http://docs.test?to=http://a.test/": ("docs.test", "", None, "allow"),
        "http://É.contest/en/bets\n": ("É.contest", "/en/bets\n", None, "block"),
        "http://bets.example/en/"
        + "a/" * 50_000: ("bets.example", "/en/" + "a/" * 50_000, None, "allow"),
        "a.test/en/bets": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = make_df(
        spark,
        "url string, host int, rule int",
        [(url, 1, None) for url in [*expected] * 2],
    )
    classified_df = classify_urls(
        pages, LISTED_RULES, [MinedRule(frozenset({"path:en", "path:bets"}), 3, 1.0)]
    )
    rows = values(classified_df, "url", "host", "path", "rule", "verdict")
    assert (
        len(rows) == 2 * len(expected) and {row[0]: row[1:] for row in rows} == expected
    )


def test_blocklist_scales_to_100k_hosts(spark):
    blocklist = [ListedRule("block", f"site{i}.test") for i in range(0, 200_000, 2)]
    pages = spark.range(5000, numPartitions=2).selectExpr(
        "id", "concat('http://www.site', id, '.test/a') AS url"
    )
    assert values(
        classify_urls(pages, blocklist).filter("verdict = 'block'"), "id"
    ) == list(range(0, 5000, 2))


def test_mined_rules_match_brute_force_and_generalize_to_unseen_urls(spark):
    rng, examples = random.Random(0), []
    for _ in range(1500):
        first, second = rng.sample(["free", "win", "news", "shop", "casino", "wiki"], 2)
        path = rng.choice(["en", "de", "prize"])
        tokens = frozenset(
            {f"host:{first}", f"host:{second}", "host:example", f"path:{path}"}
        )
        blocked = (
            "host:casino" in tokens
            or tokens >= {"host:free", "path:prize"}
            or rng.random() < 0.03
        )
        examples.append(
            (
                f"http://{first}-{second}.example/{path}/{rng.randrange(99)}",
                tokens,
                blocked,
            )
        )

    rows = [(url, blocked) for url, _, blocked in examples] + [
        (None, True),
        ("http://casino.example/", None),
    ]
    rules = mine_rules(make_labelled_urls(spark, rows), min_count=10)
    assert {rule.tokens: rule.support for rule in rules} == rules_by_brute_force(
        examples, 10
    )

    unseen_urls = [
        "http://a.casino.invalid",
        "http://b.free.invalid/x/prize",
        "http://c.free.invalid/casino",
    ]
    classified_df = classify_urls(
        make_df(spark, "url string", zip(unseen_urls)), mined=rules
    )
    assert [row.mined_rule for row in classified_df.collect()] == [
        "host:casino",
        "host:free & path:prize",
        None,
    ]


def test_mines_rules_regardless_of_url_token_count(spark):
    rng, examples = random.Random(1), []
    for _ in range(300):
        words = rng.sample("abcdefghijklmnopqrstuvwx", rng.randint(2, 14))
        blocked = {"a", "b", "c"} <= set(words) or rng.random() < 0.7
        examples.append(
            (
                f"http:///{'/'.join(words)}",
                frozenset(f"path:{word}" for word in words),
                blocked,
            )
        )
    rules = mine_rules(
        make_labelled_urls(spark, [(url, blocked) for url, _, blocked in examples]),
        min_count=9,
    )
    expected = rules_by_brute_force(examples, 9)
    assert {rule.tokens: rule.support for rule in rules} == expected and len(
        expected
    ) > 5


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    path = "/".join(f"t{i}" for i in range(2000))
    blocked = [(f"http://hot.example/{path}", True)] * 50
    allowed = [("http://calm.example/", False)] * 50
    assert [
        len(rule.tokens)
        for rule in mine_rules(make_labelled_urls(spark, blocked + allowed))
    ] == [1] * 2001

    hard_negatives = [
        (f"http://calm.example/{path}", False),
        ("http://hot.example/", False),
    ] * 25
    assert [
        rule.tokens
        for rule in mine_rules(make_labelled_urls(spark, blocked + hard_negatives))
    ] == [{"host:hot", "path:t0"}]


def test_empty_input_returns_no_rules_or_verdicts(spark):
    assert mine_rules(make_labelled_urls(spark, [])) == []
    assert classify_urls(make_labelled_urls(spark, [])).collect() == []
