"""Tests for URL filter rules and path templates. All URLs are synthetic."""

import random
from itertools import product

import pytest

from furrow.llm.jobs import URL_RULES, url_verdicts
from furrow.llm.url_filter import classify_urls, generate_seed_labels
from furrow.llm.url_templates import Branch, TemplateRules, merge_similar_branches
from tests.comparison import create_df, collect_sorted_tuples
from tests.llm.texts import random_words, with_clashing_columns


def run_judge_urls(spark, urls, labelled_urls=(), rules=URL_RULES, **options):
    pages = with_clashing_columns(
        create_df(spark, enumerate(urls), "page_id long, url string")
    )
    labels = with_clashing_columns(
        create_df(spark, labelled_urls, "url string, is_unwanted boolean")
    )
    return (
        classify_urls(pages, labels, rules, TemplateRules(**options))
        .orderBy("page_id")
        .collect()
    )


def generate_site(seed, n_pages):
    """Yield (url, is_unwanted) pairs, labelling all shop pages and every language's ads section as unwanted."""
    rng = random.Random(seed)
    for i, slug in enumerate(random_words(seed, n_pages)):
        language = rng.choice(["de", "en", "fr", "shop"])
        section = rng.choice(["news", "sport", "ads"])
        page = rng.choice([f"{i}.html", slug, f"{rng.getrandbits(127):032x}/a/b/c"])
        yield f"https://site.test/{language}/{section}/{page}", language == "shop" or section == "ads"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.NET/en/1?x=/y#z": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "://net/": ("net", "/", "net/", "block"),
        "http://example.net?u=http://b.net/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://É.planet/a\nb": ("É.planet", "/a\nb", None, "allow"),
        "http://example.com/de/"
        + "x/"
        * 50_000: ("example.com", "/de/" + "x/" * 50_000, "example.com/de/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [row[1:5] for row in run_judge_urls(spark, [*cases, *cases])] == [
        *cases.values()
    ] * 2


def test_templates_generalize_from_noisy_labels_to_unseen_pages(
    spark, without_broadcasts
):
    rng = random.Random(0)
    held_out = dict(generate_site("held out", 300))
    labelled_urls = [
        (url, is_unwanted != (rng.random() < 0.05))
        for url, is_unwanted in generate_site("training", 1500)
    ]
    labelled_urls += [("http://once.test/a", True)] * 50 + [
        (None, True),
        ("http://unknown.test/", None),
    ]
    *rows, single_url_row, unlabelled_row = run_judge_urls(
        spark,
        [*held_out, "http://once.test/a", "http://unknown.test/"],
        labelled_urls,
        {},
    )
    assert [row.verdict == "block" for row in rows] == list(held_out.values())
    templates = {"/".join(row.template.split("/")[:3]) for row in rows}
    assert templates == {
        "/{de|en|fr}/{news|sport}",
        "/{de|en|fr}/ads",
        "/shop/{ads|news|sport}",
    }
    assert single_url_row.verdict == "allow" and 0.6 < single_url_row.purity < 0.7
    assert unlabelled_row[-3:] == ("allow", None, None)


@pytest.mark.parametrize(
    "options", [{}, {"shapes_per_task": 1000}], ids=["in one task", "by joins"]
)
def test_blocks_small_unwanted_section_of_large_host(spark, options):
    sections = ["casino", *map("".join, product("klmnopqrst", repeat=3))]
    labelled_urls = [
        (f"http://big.test/{name}/{i}", name == "casino")
        for name in sections
        for i in range(8)
    ]
    casino_row, *other_rows = run_judge_urls(
        spark,
        [f"http://big.test/{name}/99" for name in sections],
        labelled_urls,
        {},
        **options,
    )
    assert (casino_row.verdict, casino_row.template) == ("block", "/casino/{n}")
    assert [(row.verdict, row.template) for row in other_rows] == [
        ("allow", "/{kkk|...998 more...|ttt}/{n}")
    ] * 1000


def test_splitting_node_across_tasks_does_not_change_result(spark, without_broadcasts):
    rng = random.Random(1)
    labelled_urls = [
        (url, is_unwanted != (rng.random() < 0.2))
        for url, is_unwanted in generate_site("training", 900)
    ]
    labelled_urls += [("https://site.test/de", True), ("https://small.test/a", False)]
    urls = [
        *dict(generate_site("held out", 200)),
        *dict(labelled_urls),
        "https://site.test/unseen/ads",
        "https://site.test/de/x/1",
    ]
    assert run_judge_urls(
        spark, urls, labelled_urls, {}, shapes_per_task=60
    ) == run_judge_urls(spark, urls, labelled_urls, {})


def test_distinguishes_sections_at_any_path_depth(spark):
    prefixes = ["http://a.test/en/site/blog", "http://b.test" + "/x" * 5000]
    sections = {
        f"{prefix}/{name}": name == "ads"
        for prefix in prefixes
        for name in ("ads", "news")
    }
    labelled_urls = [
        (f"{section}/{slug}", label)
        for section, label in sections.items()
        for slug in random_words(section, 20)
    ]
    rows = run_judge_urls(
        spark, [f"{section}/unseen" for section in sections], labelled_urls, {}
    )
    assert [row.verdict == "block" for row in rows] == list(sections.values())
    assert [f"http://{row.host}{row.template}" for row in rows] == [
        f"{section}/*" for section in sections
    ]


def test_merges_only_branches_without_significant_difference():
    branches = [
        Branch(["a"], 100, 10),
        Branch(["b"], 100, 50),
        Branch(["c"], 100, 13),
        Branch(["d"], 2, 2),
    ]
    assert merge_similar_branches(branches, 6.63) == [
        Branch(["a", "c"], 200, 23),
        Branch(["b", "d"], 102, 52),
    ]


def test_seed_labels_use_url_and_visible_text(spark):
    text = " ".join(random_words(0, 60))
    pages = [
        ("http://a.test/roads", f"<p>{text}"),
        ("http://b.test/ads/", text),
        ("http://c.test/", f"<script>{text}"),
    ]
    labels = generate_seed_labels(
        create_df(spark, [*pages, ("http://d.test/", None)], "url string, html string")
    )
    assert [row[1] for row in collect_sorted_tuples(labels)] == [
        False,
        True,
        True,
        None,
    ]


def test_empty_input_returns_no_rows_and_unknown_verdict_raises(spark):
    assert run_judge_urls(spark, []) == []
    with pytest.raises(ValueError, match="maybe"):
        run_judge_urls(spark, [], rules={"org/": "maybe"})


def test_job_classifies_every_page_and_blocks_some_by_template(spark, data_dir):
    rows = url_verdicts(spark, data_dir).collect()
    assert (
        len({row.page_id for row in rows})
        == len(rows)
        == spark.read.parquet(f"{data_dir}/pages.parquet").count()
    )
    assert all(row.verdict == URL_RULES[row.rule] for row in rows if row.rule)
    assert {row.verdict for row in rows if not row.rule} == {"allow", "block"}
