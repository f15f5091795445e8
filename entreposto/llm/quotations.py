"""Convert email-style conversations with quoted replies into chat transcripts.

A line's quote level is its number of leading ``>`` markers. To find each reply's parent, quoted
passages are normalised, hashed and joined to the first message that contains them unquoted. That
join uses only hashes and keys; the message text is attached once, after ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    format_string,
    inline,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from entreposto.llm.columns import null_to_empty
from entreposto.llm.reply_order import MAX_COLLECTED_MESSAGES, order_replies
from entreposto.operators.frames import union_by_name
from entreposto.operators.joins import lookup
from entreposto.operators.numbering import number_rows
from entreposto.scratch import materialize

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>"
UNKNOWN_ROLE = "unknown"
MESSAGES_PER_PART = 64

_QUOTE_MARKERS = r"[ \t]*+>[> \t]*+"
# These match at line start. Fenced code is matched first (group 1) so it is never read as a quote.
_CODE = r"(```(?s:.*?)(?:^```|\z))"
_ATTRIBUTION = rf".*+(?<=(?:wrote|writes): ?)\n\n?(?={_QUOTE_MARKERS})"
_CODE_OR_QUOTING = rf"(?md)^(?:{_CODE}|{_QUOTE_MARKERS}.*+\n?|{_ATTRIBUTION})"
# Group 2 captures consecutive lines with the same quote prefix.
_CODE_OR_QUOTED_BLOCK = (
    rf"(?md)^(?:{_CODE}|(({_QUOTE_MARKERS}).*+(?:\n\3(?![> \t]).*+)*+))"
)


def link_quotations(messages: DataFrame) -> DataFrame:
    """Link ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) to parents and order them.

    A passage is a whole line or a sentence. Sentences are compared by their lower-cased letters and
    digits, so partial and re-wrapped quotes still match. There is no minimum length. A passage's
    source is the first earlier turn with the same ``conv_id`` that contains it. The parent is
    chosen by lowest quote level, then longest quoted length, then latest turn; a message quoted in
    full outranks earlier ones with the same passages. A message without a parent starts a thread.

    Returns one row per message with ``conv_id``, ``thread_turn`` and ``thread_id`` (the turn and a
    hash of the thread's first message), zero-based ``position`` and ``depth`` in the thread,
    ``turn``, ``parent_turn``, the ``quote_level`` that matched the parent, ``role``, and ``text``
    with quotes and their "... wrote:" attribution lines removed. Fenced code is never a quote.

    Text length is unlimited. Null text is treated as empty, a null role as ``unknown``, and all
    null ``conv_id`` values as one conversation. Null turns sort first, and ties are broken by hash.
    Rows are deduplicated, other columns are ignored, and empty input returns an empty result.
    """
    return union_by_name(_linked(messages))


def build_conversations(
    messages: DataFrame,
    template: str = CHAT_TEMPLATE,
    part_messages: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Apply :func:`link_quotations` and :func:`format_conversations` in one step.

    Combining them shuffles the text only once, except for very large conversations.
    """
    linked_dfs = _linked(messages)
    return union_by_name(
        format_conversations(df, template, part_messages) for df in linked_dfs
    )


def format_conversations(
    linked_df: DataFrame,
    template: str = CHAT_TEMPLATE,
    part_messages: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Format threads from :func:`link_quotations` as transcripts, splitting long ones into parts.

    Returns ``conv_id``, ``thread_turn``, ``thread_id``, a zero-based ``part``, ``turns`` and
    ``parent_turns`` in reply order, and ``transcript``, which renders each role and text with
    ``template``. Messages that contained only quotes are kept with empty text.
    """
    formatted = format_string(template, "role", "text").alias("written")
    entries = sort_array(
        collect_list(struct("position", "turn", "parent_turn", formatted))
    )
    part = floor(col("position") / part_messages).alias("part")
    thread_keys = ["conv_id", "thread_turn", "thread_id"]
    return (
        linked_df.groupBy(*thread_keys, part)
        .agg(entries.alias("entries"))
        .select(
            *thread_keys,
            "part",
            col("entries.turn").alias("turns"),
            col("entries.parent_turn").alias("parent_turns"),
            array_join("entries.written", "\n").alias("transcript"),
        )
    )


def _linked(messages: DataFrame) -> list[DataFrame]:
    """Link messages, partitioned by ``conv_id``; return any large conversations separately."""
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = null_to_empty("text")
    key = struct("conv_id", "turn", xxhash64(role, text).alias("digest"))
    lf_text = when(text.contains("\r"), regexp_replace(text, r"\r\n?", "\n")).otherwise(
        text
    )
    keyed = messages.select(
        key.alias("message"), role.alias("role"), lf_text.alias("text")
    )
    hashed = materialize(_hash_passages(keyed))
    keys, _ = number_rows(hashed.select("message").distinct(), ["message"], "serial")
    ordered = materialize(
        order_replies(_with_parents(keys, hashed), col("message.conv_id"))
    )

    content = struct("role", _strip_quoted_text(col("text")).alias("text")).alias(
        "said"
    )
    metadata = struct(
        col("root.turn").alias("thread_turn"),
        xxhash64("root").alias("thread_id"),
        "position",
        "depth",
        "message.turn",
        col("parent.turn").alias("parent_turn"),
        "quote_level",
    ).alias("place")
    df = union_by_name(
        [keyed.select("message.*", content), ordered.select("message.*", metadata)]
    )
    sizes = hashed.groupBy(xxhash64("message.conv_id").alias("discussion")).count()
    large = materialize(sizes.filter(col("count") > MAX_COLLECTED_MESSAGES))
    if large.isEmpty():
        return [_merge_message_rows(df.repartition("conv_id"))]
    df = df.withColumn("discussion", xxhash64("conv_id"))
    return [
        _merge_message_rows(
            lookup(df, large, "discussion", "left_anti").repartition("conv_id")
        ),
        _merge_message_rows(lookup(df, large, "discussion", "left_semi")),
    ]


def _merge_message_rows(df: DataFrame) -> DataFrame:
    """Merge each message's metadata and content. Unlike a join, this preserves partitioning."""
    return (
        df.groupBy("conv_id", "turn", "digest")
        .agg(F.max("place").alias("place"), F.max("said").alias("said"))
        .select("conv_id", "place.*", "said.*")
    )


def _strip_quoted_text(text: Column) -> Column:
    unquoted = when(text.contains(">"), regexp_replace(text, _CODE_OR_QUOTING, "$1"))
    return btrim(unquoted.otherwise(text), lit("\n"))


def _split_passages(block: Column) -> Column:
    """Split a block into normalised lines, sentences and per-line sentence fragments."""

    def split_fragments(sentence: Column) -> Column:
        # Most removed characters are spaces, and a literal replace is much cheaper than a regex.
        without_spaces = replace(sentence, lit(" "))
        return split(regexp_replace(without_spaces, r"[^\p{L}\p{N}\n]+", ""), "\n")

    stripped = lowered = lower(block)
    for char in " \t>":
        stripped = replace(stripped, lit(char))
    sentences = transform(split(lowered, r"[.!?]\s"), split_fragments)
    passages = transform(
        sentences, lambda parts: array_append(parts, array_join(parts, ""))
    )
    return array_remove(array_union(flatten(passages), split(stripped, "\n")), "")


def _hash_passages(messages: DataFrame) -> DataFrame:
    """Hash each message's unquoted passages (``own``) and its ``quotes``, with their levels."""

    def hash_passage(length: Column, *content: Column) -> Column:
        passage_hash = xxhash64("message.conv_id", *content)
        return struct(passage_hash.alias("passage"), length.alias("chars"))

    def hash_passages_and_block(passages: Column) -> Column:
        total_chars = aggregate(
            passages, lit(0), lambda acc, passage: acc + F.length(passage)
        )
        hashes = transform(
            passages, lambda passage: hash_passage(F.length(passage), passage)
        )
        all_hashes = array_append(
            hashes, hash_passage(total_chars, passages, size(passages))
        )
        return F.filter(all_hashes, lambda passage: passage["chars"] > 0)

    def hash_block(block: Column) -> Column:
        # Wrap the passages in a one-element array so the split is evaluated once, not per use.
        return flatten(
            transform(array(_split_passages(block)), hash_passages_and_block)
        )

    def parse_quote(block: Column) -> Column:
        level = regexp_count(regexp_extract(block, _QUOTE_MARKERS, 0), lit(">"))
        return struct(level.alias("level"), hash_block(block).alias("passages"))

    blocks = regexp_extract_all("text", lit(_CODE_OR_QUOTED_BLOCK), 2)
    unquoted = hash_block(_strip_quoted_text(col("text")))["passage"]
    return messages.select(
        "message", unquoted.alias("own"), transform(blocks, parse_quote).alias("quotes")
    )


def _with_parents(keys: DataFrame, hashed: DataFrame) -> DataFrame:
    """Return each ``message`` with its ``parent`` and ``quote_level``, or nulls if unmatched.

    Passages are shuffled with their message's ``serial`` number, which sorts like the message key.
    """
    numbered = lookup(hashed, keys, "message", "inner")
    sources = (
        numbered.select("serial", explode("own").alias("passage"))
        .groupBy("passage")
        .agg(F.min("serial").alias("author"))
    )
    quotes = numbered.select("serial", inline("quotes"))
    quotes = quotes.select("serial", "level", inline("passages"))
    rank_key = struct((-col("level")).alias("nearness"), "chars", "author")
    best_matches = (
        lookup(quotes, sources, "passage", "inner")
        .filter("author < serial")
        .groupBy("serial", "author", "level")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("serial")
        .agg(F.max(rank_key).alias("best"))
        .select("serial", "best.author", (-col("best.nearness")).alias("quote_level"))
    )
    parents = keys.select(col("serial").alias("author"), col("message").alias("parent"))
    links = keys.join(
        lookup(best_matches, parents, "author", "inner"), "serial", "left"
    )
    # Prevent hash collisions from linking messages across conversations.
    is_same_conv = col("parent.conv_id").eqNullSafe(col("message.conv_id"))
    cols = (
        when(is_same_conv, col(name)).alias(name) for name in ("parent", "quote_level")
    )
    return links.select("message", *cols)
