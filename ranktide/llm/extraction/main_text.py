"""Extract the main text of web pages with a CRF that labels each leaf block as content or boilerplate."""

import math
import random
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import chain, compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ranktide.llm.common.batches import apply_to_texts
from ranktide.llm.common.documents import text_or_empty
from ranktide.llm.common.fitting import hashed_sample
from ranktide.llm.extraction.blocks import Block, extract_leaf_blocks
from ranktide.llm.extraction.crf import ChainCRF, fit_crf
from ranktide.llm.extraction.layouts import generate_page
from ranktide.plans.scratch import keep
from ranktide.plans.shipping import ship_package

_SEQUENCE_SCHEMA = pa.schema(
    {"features": pa.list_(pa.list_(pa.string())), "labels": pa.list_(pa.int32())}
)


def extract_main_text(pages_df: DataFrame, model: ChainCRF) -> DataFrame:
    """Return ``(page_id, url, text)`` per row, with the content blocks of ``html`` one per line in document order.

    The text is empty if the HTML is null, empty or has no content blocks. Pages are never truncated. Null and
    duplicate ids and URLs pass through, other columns are ignored, and empty input produces empty output.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, model) for html in htmls.to_pylist()], pa.string()
        )

    text = apply_to_texts(
        pages_df.sparkSession, extract_batch, "string", text_or_empty("html")
    )
    return pages_df.select("page_id", "url", text.alias("text"))


def main_text(html: str, model: ChainCRF) -> str:
    """Extract the main text of a single page."""
    blocks = extract_leaf_blocks(html)
    labels = model.decode(block_features(blocks))
    return "\n".join(
        block.text for block, label in zip(blocks, labels, strict=True) if label
    )


def block_features(blocks: Sequence[Block]) -> list[list[str]]:
    """Build per-block features: ancestor tags and roles, landmark rank relative to the page maximum, and text shape."""
    max_rank = _best_landmark(blocks)
    return [
        [
            "bias",
            f"tag={context.tag}",
            *(
                f"ancestor={tag}"
                for tag in sorted(context.ancestors - {"html", "body"})
            ),
            f"furniture={context.in_furniture}",
            f"landmark={'none' if not max_rank else 'best' if context.landmark >= max_rank else 'lesser'}",
            f"links={int(3 * link_density + 0.5)}",
            f"links={int(3 * link_density + 0.5)},landmark={context.landmark > 1}",
            f"words={min((text.count(' ') + 1).bit_length(), 7)}",
            f"ends_sentence={text[-1] in '.!?。'}",
            f"copyright={'©' in text},landmark={context.landmark > 1}",
        ]
        for text, link_density, context in blocks
    ]


def _best_landmark(blocks: Sequence[Block]) -> int:
    return max(
        (block.context.landmark for block in blocks if not block.context.in_furniture),
        default=0,
    )


def labels_from_markup(blocks: Sequence[Block]) -> list[int] | None:
    """Infer block labels from ``<article>`` or ``<main>`` markup, or return None if the page uses neither."""
    max_rank = _best_landmark(blocks)
    if max_rank < 2:
        return None
    return [
        int(block.context.landmark == max_rank and not block.context.in_furniture)
        for block in blocks
    ]


def labels_from_text(blocks: Sequence[Block], text: str) -> list[int]:
    """Infer block labels by best-effort alignment of the blocks with the lines of the ground-truth ``text``."""
    lines = [" ".join(line.split()) for line in text.split("\n") if line.strip()]
    labels = [0] * len(blocks)
    for start, _, count in SequenceMatcher(
        None, [block.text for block in blocks], lines, False
    ).get_matching_blocks():
        labels[start : start + count] = [1] * count
    return labels


def train_extractor(
    pages_df: DataFrame,
    main_text_column: str | None = None,
    *,
    max_pages: int = 400,
    max_page_bytes: int = 500_000,
    max_blocks: int = 500,
    extra_layouts: int = 800,
) -> ChainCRF:
    """Train on a hash-based sample of up to ``max_pages`` labelled pages within ``max_page_bytes`` and ``max_blocks``.

    Labels come from the non-null ground-truth texts in ``main_text_column``. If no column is given, they are inferred
    from ``<article>`` or ``<main>`` markup. The training set is augmented with about ``extra_layouts`` synthetic
    pages in total. If no page is labelled, the model is trained only on synthetic pages built from the input's
    prose. If there is no prose either, the model extracts nothing.
    """
    html = F.col("html")
    target = F.col(main_text_column) if main_text_column else F.lit(None).cast("string")
    valid_df = pages_df.where(F.octet_length(html).between(1, max_page_bytes)).select(
        html, target.alias("truth")
    )
    labelled_df = valid_df.where(
        F.isnotnull("truth")
        if main_text_column
        else html.rlike(r"(?i)<(article|main)[\s>]")
    )
    sample = keep(
        hashed_sample(
            valid_df if labelled_df.isEmpty() else labelled_df, html, max_pages
        ),
        count=F.count("*"),
    )
    layouts_per_page = math.ceil(extra_layouts / max(sample.totals["count"], 1))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in chain.from_iterable(batch.to_pylist() for batch in batches):
            if len(blocks := extract_leaf_blocks(page["html"])) <= max_blocks:
                variants = _labelled_variants(
                    blocks, page["truth"], layouts_per_page, random.Random(page["html"])
                )
                rows = [
                    {"features": block_features(variant), "labels": labels}
                    for variant, labels in variants
                ]
                yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)

    ship_package(pages_df.sparkSession)
    sequences = sample.frame.mapInArrow(
        featurise, from_arrow_schema(_SEQUENCE_SCHEMA)
    ).toArrow()
    sample.release()
    return fit_crf(
        sorted(
            zip(
                sequences["features"].to_pylist(),
                sequences["labels"].to_pylist(),
                strict=True,
            )
        )
    )


def _labelled_variants(
    blocks: Sequence[Block], target_text: str | None, n_layouts: int, rng: random.Random
) -> Iterator[tuple[Sequence[Block], list[int]]]:
    """Yield ``(blocks, labels)`` for the original page, if labelled, and for ``n_layouts`` synthetic variants."""
    labels = (
        labels_from_markup(blocks)
        if target_text is None
        else labels_from_text(blocks, target_text)
    )
    if labels is None:
        paragraphs = [block.text for block in blocks if _is_prose(block)]
    else:
        paragraphs = [block.text for block in compress(blocks, labels)]
        yield blocks, labels
    for _ in range(n_layouts if paragraphs else 0):
        markup, labels = generate_page(paragraphs, rng)
        yield extract_leaf_blocks(markup), labels


def _is_prose(block: Block) -> bool:
    return not (block.link_share or block.context.in_furniture or "©" in block.text)
