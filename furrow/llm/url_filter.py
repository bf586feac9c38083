"""Allow or block URLs using explicit rules, falling back to each host's learned tree of path templates."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

from furrow.functions.literals import typed_literal
from furrow.llm.url_templates import TemplateRules, with_templates

DEFAULT_TEMPLATE_RULES = TemplateRules()

# URL keywords that mark a page as unwanted.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
MIN_PAGE_LETTERS = 200

# Non-visible markup. Possessive quantifiers and optional terminators keep matching linear on malformed HTML.
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1|\z)[^>]*+>?|<[^>]*+>?"


def classify_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Mapping[str, str],
    template_rules: TemplateRules = DEFAULT_TEMPLATE_RULES,
) -> DataFrame:
    """Assign a `verdict` of 'allow' or 'block' to each row of `pages` (`page_id`, `url`).

    `rules` maps a host and path prefix, such as `example.net/en/`, to a verdict. A rule matches its host and all
    subdomains. The longest match takes precedence, with ties broken by the longer host. If no rule matches, a URL is
    blocked when its template is rejected by the tree learned from `labelled` (`url`, `is_unwanted`). The result has
    `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity`.

    A URL that is null or lacks `://` has an empty host and path. Hosts without labels have no template and are allowed
    by default. URLs are never truncated. Null and duplicate ids are passed through. Extra columns are ignored, and
    the result is empty if `pages` is empty.
    """
    labels = labelled.select(*host_and_path(col("url")), "is_unwanted")
    pages_with_templates = with_templates(
        pages.select("page_id", *host_and_path(col("url"))), labels, template_rules
    )
    template_verdict = when(
        col("purity") >= template_rules.reject_purity, "block"
    ).otherwise("allow")
    return pages_with_templates.withColumn(
        "fitting", _longest_matching_rule(rules)
    ).select(
        "page_id",
        "host",
        "path",
        concat("fitting.host", "fitting.path").alias("rule"),
        coalesce("fitting.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def generate_seed_labels(pages: DataFrame) -> DataFrame:
    """Generate heuristic labels (`url`, `is_unwanted`) from the pages (`url`, `html`) of an unlabelled crawl.

    A page is unwanted if its URL contains one of the `SPAM_WORDS` or it has fewer than `MIN_PAGE_LETTERS` visible
    letters. If `url` or `html` is null, the label is null unless the other column marks the page as unwanted.
    """
    is_spam = col("url").rlike(rf"(?i)(?<![a-z])(?:{'|'.join(SPAM_WORDS)})(?![a-z])")
    has_text = regexp_replace("html", _MARKUP_PATTERN, "").rlike(
        rf"\A(?:\P{{L}}*+\p{{L}}){{{MIN_PAGE_LETTERS}}}"
    )
    return pages.select("url", (is_spam | ~has_text).alias("is_unwanted"))


def host_and_path(url: Column) -> list[Column]:
    """Extract the ASCII-lowercased `host` after the first `://`, and the `path` without its query or fragment."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return [
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    if invalid_verdicts := set(rules.values()) - {"allow", "block"}:
        raise ValueError(
            f"a verdict must be 'allow' or 'block', got {sorted(invalid_verdicts)}"
        )
    entries = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    ):
        host, slash, path = rule.partition("/")
        entries.append(
            {"host": host.lower(), "path": slash + path, "verdict": rules[rule]}
        )

    def matches_url(rule: Column) -> Column:
        url_host, rule_host = (
            concat(lit("."), host) for host in (col("host"), rule.host)
        )
        return url_host.endswith(rule_host) & col("path").startswith(rule.path)

    return get(
        F.filter(
            typed_literal(
                entries, "array<struct<host string, path string, verdict string>>"
            ),
            matches_url,
        ),
        0,
    )
