"""Extract the main text of web pages, using a decision tree to classify each text block as content or boilerplate."""

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, when

from furrow.llm.batches import apply_text_udf
from furrow.llm.html_blocks import BlockFeatures, flatten_page
from furrow.llm.labelled_pages import generate_labelled_blocks
from furrow.sources.schemas import double_columns_ddl

TREE_DEPTH = 8

_MIN_BLOCKS_PER_LEAF = 3
_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {"text": pa.string(), **dict.fromkeys(BlockFeatures._fields, pa.float64())}
    )
)


def extract_text_blocks(html: Column | str) -> Column:
    """Return a page's blocks in order, each with its `text` and `BlockFeatures`. Label them to train a custom tree."""

    def flatten_pages(pages: pa.Array) -> pa.Array:
        flattened = map(flatten_page, pages.fill_null("").to_pylist())
        return pa.array(
            [[(text, *features) for text, features in blocks] for blocks in flattened],
            _BLOCKS_TYPE,
        )

    return apply_text_udf(
        flatten_pages,
        html,
        f"array<struct<text string, {double_columns_ddl(BlockFeatures._fields)}>>",
    )


def train_block_tree(
    blocks: DataFrame, max_depth: int = TREE_DEPTH
) -> DecisionTreeClassificationModel:
    """Fit a decision tree on the `BlockFeatures` columns and `is_main` label. Rows with a null in these are dropped."""
    assembler = VectorAssembler(
        inputCols=list(BlockFeatures._fields), outputCol="features"
    )
    training_data = blocks.select(
        *BlockFeatures._fields, col("is_main").cast("double").alias("label")
    ).dropna()
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=_MIN_BLOCKS_PER_LEAF, seed=0
    )
    return classifier.fit(assembler.transform(training_data))


def extract_main_text(
    pages: DataFrame, tree: DecisionTreeClassificationModel | None = None
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` for each row of `pages` (`page_id`, `url`, `html`).

    Blocks that `tree` classifies as main content are joined with a space in page order. By default the tree is
    trained on the output of `generate_labelled_blocks`. Scripts, styles and hidden elements never produce a block.

    A null or empty page, or one with no main content, yields an empty string. There is no limit on page length or
    nesting depth, and malformed HTML is tolerated. Ids and URLs are passed through, including nulls and duplicates.
    Extra columns are ignored. Empty input returns no rows.
    """
    root = (
        tree or train_block_tree(generate_labelled_blocks(pages.sparkSession))
    )._java_obj.rootNode()
    main_blocks = F.filter(
        extract_text_blocks("html"), lambda block: _tree_to_expression(root, block)
    )
    return pages.select(
        "page_id", "url", array_join(main_blocks["text"], " ").alias("text")
    )


def _tree_to_expression(node: JavaObject, block: Column) -> Column:
    """Convert the tree to a column expression, so blocks can be classified without exploding and regrouping pages."""
    if node.numDescendants() == 0:
        return lit(node.prediction() == 1)
    goes_left = (
        block[BlockFeatures._fields[node.split().featureIndex()]]
        <= node.split().threshold()
    )
    return when(goes_left, _tree_to_expression(node.leftChild(), block)).otherwise(
        _tree_to_expression(node.rightChild(), block)
    )
