"""Generate a small training set of labelled text blocks from synthetic pages with common web layouts.

The classifier only uses page structure, so all main content words are "main" and all boilerplate words are "other".
"""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from furrow.functions.literals import literal_table
from furrow.llm.html_blocks import BlockFeatures, flatten_page
from furrow.sources.schemas import double_columns_ddl

# `{name}` expands to a random alternative of that rule; `{name n}` is expanded between 1 and n times.
_PAGE_GRAMMAR = {
    "page": [
        "{top}{extra}<article><h1>{line}</h1>{content 9}</article>{extra 3}{bottom}",
        "{top}<main><article><header><h1>{line}</h1>{note}</header>{content 9}</article>{extra 3}</main>{bottom}",
        "{top}<main><header><h1>{line}</h1></header><article>{prose}{content 9}</article></main>{named 2}{bottom}",
        "{top}{extra}<article><h1>{line}</h1><section>{content 4}</section><div>{content 4}</div></article>{bottom}",
        "{top}<div><div><h1>{line}</h1>{prose}{content 9}</div>{extra 3}</div>{bottom}",
        "{top}<div><h1>{line}</h1><div>{prose}{content 9}</div></div>{named 3}{bottom}",
        "{top}{named}<div>{prose}{content 9}</div>{named 2}{bottom}",
        "{top}{named}<article>{prose}{content 4}</article>{named 2}{bottom}",
        "{top}<table><tr><td>{links}</td><td><h2>{line}</h2>{essay}<br>{text}<br>{text}</td></tr></table>{bottom}",
        "{top}<h1>{line}</h1>{prose}{content 9}{named}{bottom}",
        "{top}{named 3}<footer>{note}</footer>",
        "<p>{text}</p>",
        "<h1>{line}</h1>{content 3}",
        "{text}",
    ],
    "top": [
        "<nav>{links}</nav>",
        "<header><h1>{note}</h1><p>{note}</p><nav>{links}</nav></header>",
        "<div id=header>{note}</div><div class=menu>{link_row}</div>",
        "<div>{link_row}</div>",
        "<div>{links}</div>",
    ],
    "bottom": [
        "<footer>{note}</footer>",
        "<footer><p>{blurb}</p>{links}</footer>",
        "<div class=footer>{blurb} {link}</div>",
        "<div>{link_row}</div><div>{note}</div>",
    ],
    "content": [
        *["<p>{text}</p>"] * 6,
        "<p>{text} <a href=x>{line}</a> {text}</p>",
        "<p>{line} <a href=x>{line}</a></p>",
        "{prose}<p><a href=x>{line}</a></p>{prose}",
        "<h2>{line}</h2><p>{text}</p>",
        "<ul><li>{line}<li>{text}<li>{line}</ul>",
        "<blockquote>{text}</blockquote>",
        "{prose}<div>{essay}</div>{prose}",
        "{prose}<table><tr><td>{line}<td>{line}</table>{prose}",
        "<p>{text}</p>{named}",
    ],
    "extra": [
        "{named}",
        "{named}",
        "<div><h3>{note}</h3>{links}</div>",
        "<div><div><p>{note}</p><p>{blurb}</p></div><div><p>{note}</p><p>{blurb}</p></div></div>",
        "<div>{note}</div>",
        "<div><p>{blurb} {link}</p></div>",
    ],
    "named": [
        "<div class=ad>{note}</div>",
        "<aside><h3>{note}</h3><p>{blurb}</p>{links}</aside>",
        "<div class=cookie-notice><p>{blurb} {link}</p></div>",
        "<form><p>{blurb}</p></form>",
        "<section id=comments><h2>{note}</h2><p>{blurb} {blurb} {blurb} {blurb}</p><p>{note}</p></section>",
    ],
    "prose": ["<p>{essay}</p>"],
    "text": ["{line}", "{line} {line} {line}", "{essay}"],
    "links": ["<ul><li>{link}{link_item 4}</ul>"],
    "link_item": ["<li>{link}"],
    "link_row": ["{link} {link} {link}", "{link} | {link} | {link}"],
    "link": ["<a href=x>{note}</a>", "<a href=x>other</a>"],
}
# Placeholders that expand to plain text, mapped to (word, min repeats, max repeats).
_TEXT_SPECS = {
    "line": ("main", 1, 12),
    "essay": ("main", 30, 150),
    "note": ("other", 1, 12),
    "blurb": ("other", 5, 50),
}


def generate_labelled_blocks(
    spark: SparkSession, n_pages: int = 200, seed: int = 0
) -> DataFrame:
    """Return the `BlockFeatures` and `is_main` label of every block in `n_pages` synthetic pages."""
    rows = [
        {**features._asdict(), "is_main": text.startswith("main")}
        for page in generate_synthetic_pages(n_pages, seed)
        for text, features in flatten_page(page)
    ]
    return literal_table(
        spark, rows, f"{double_columns_ddl(BlockFeatures._fields)}, is_main boolean"
    )


def generate_synthetic_pages(n_pages: int, seed: int) -> list[str]:
    """Generate HTML pages with random layouts and text lengths. The output is deterministic for a given seed."""
    rng = random.Random(seed)

    def expand(template: str) -> str:
        return re.sub(r"\{(\w+) ?(\d*)\}", replace_placeholder, template)

    def replace_placeholder(match: re.Match) -> str:
        if match[1] in _TEXT_SPECS:
            word, min_repeats, max_repeats = _TEXT_SPECS[match[1]]
            return " ".join([word] * rng.randint(min_repeats, max_repeats))
        return "".join(
            expand(rng.choice(_PAGE_GRAMMAR[match[1]]))
            for _ in range(rng.randint(1, int(match[2] or 1)))
        )

    return [expand("{page}") for _ in range(n_pages)]
