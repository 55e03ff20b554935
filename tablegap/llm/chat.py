"""Formatting conversations into training windows under a token budget, with built-in functions only.

A window reads `<s>[SYS]...[/SYS][INST]...[/INST][REPLY]...</s>`. A turn of any other role is written
`[ROLE]name[SAYS]...[/ROLE]`. Inside a text, a control string gets a backslash after its first character, and so does
one that has such backslashes already, which makes the escaping reversible and leaves ordinary text as it is.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegap.plans.joins import join_on
from tablegap.plans.scans import RunningAggregate, add_running_aggregates
from tablegap.plans.staging import LoopState, collect_scalar, stage, union_all

_BOS_TOKEN = "<s>"
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_CONTROL_SUFFIX_PATTERN = r"/?(?:s>|(?:SYS|INST|REPLY|ROLE|SAYS)\])"
_TURN_PATTERN = r"(?s)(?:\[(SYS|INST|REPLY)\]|\[ROLE\](.*?)\[SAYS\])(.*?)(?:\[/(?:SYS|INST|ROLE)\]|</s>)"

_DELIMITER_TOKEN_COUNT = 2

# The prefix sums of tokens at a turn's `start` and `end`, and the tokens of a system turn before it.
_TURN_OFFSETS_SQL = (
    "place, end - tokens AS start, end, coalesce(system.tokens, 0) AS system_tokens"
)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*+{_CONTROL_SUFFIX_PATTERN})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*+{_CONTROL_SUFFIX_PATTERN})", "$1$2")


def _format_turn(role: Column, text: Column) -> Column:
    opening = F.concat(F.lit("[ROLE]"), escape(role), F.lit("[SAYS]"))
    closing = F.lit("[/ROLE]")
    for name, marks in _ROLE_DELIMITERS.items():
        opening = F.when(role == name, marks[0]).otherwise(opening)
        closing = F.when(role == name, marks[1]).otherwise(closing)
    return F.concat(opening, escape(text), closing)


def parse_turns(formatted: Column) -> Column:
    """The array of `role` and `text` that a formatted window holds."""

    def read(turn: Column) -> Column:
        mark, role, text = (
            F.regexp_extract(turn, _TURN_PATTERN, group) for group in (1, 2, 3)
        )
        role = unescape(role)
        for name, (opening, _) in _ROLE_DELIMITERS.items():
            role = F.when(mark == opening.strip("[]"), name).otherwise(role)
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), 0), read)


def extract_targets(formatted: Column, loss_spans: Column) -> Column:
    """The array of the texts under a window's loss mask, unescaped."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(formatted, span["start"] + 1, span["length"])
        ),
    )


class _WindowLimits(NamedTuple):
    """SQL about an array `turns`, in which the turn at index `i` is the next to be placed."""

    budget: int
    history_turns: int
    history_tokens: int

    def reach(self, first: str) -> str:
        """The prefix sum of tokens up to which a window that begins at index `first` may go."""
        return (
            f"{self.budget} - 1 - turns[{first}].system_tokens + turns[{first}].start"
        )

    def first_repeated(self) -> str:
        """Where a window begins whose first new turn is `i`."""
        return f"""array_min(filter(
            sequence(greatest(i - {self.history_turns}, 0), i),
            j -> j = i OR turns[i].start - turns[j].start <= {self.history_tokens}
                          AND turns[i].end <= {self.reach("j")}))"""

    def spans(self) -> str:
        """A section's greedy windows: they repeat turns `first` to before `fresh`, and are new from there to `last`."""
        return f"""aggregate(
            sequence(lead_in, size(turns) - 1),
            CAST(array() AS array<struct<first: int, fresh: int>>),
            (open, i) -> IF(size(open) > 0 AND turns[i].end <= {self.reach("element_at(open, -1).first")},
                            open,
                            array_append(open, struct({self.first_repeated()} AS first, i AS fresh))),
            all -> transform(all, (span, k) ->
                struct(span.first, span.fresh, coalesce(get(all, k + 1).fresh, size(turns)) - 1 AS last)))"""


def _with_prefix_sums(turns: DataFrame, longest: int) -> DataFrame:
    """Add each turn's `place` from 1, the tokens up to its `end`, and the first `system` turn before it."""
    system = "IF(role = 'system', struct(unnumbered, turn, written, tokens), NULL)"
    scans = {
        "place": RunningAggregate("sum", "1"),
        "end": RunningAggregate("sum", "tokens"),
        "system": RunningAggregate("min", system, skip_own=True),
    }
    return add_running_aggregates(
        turns,
        ["conv"],
        ["unnumbered", "turn", "role", "written", "tokens"],
        longest,
        **scans,
    )


def _next_window_starts(
    summed: DataFrame, limits: _WindowLimits, longest: int
) -> DataFrame:
    """For the `place` of each turn, where the `next` window would start if one started there; null at the end."""
    lent = summed.withColumn(
        "to", F.expr(f"explode(sequence(place, place + {limits.history_turns}))")
    )
    reaches = (
        lent.groupBy("conv", "to")
        .agg(
            F.expr(f"sort_array(collect_list(struct({_TURN_OFFSETS_SQL}))) AS turns"),
            F.expr("int(count(*)) - 1 AS i"),
        )
        .filter("turns[i].place = to")
        .withColumn("first", F.expr(limits.first_repeated()))
        .selectExpr(
            "conv", "to", f"greatest(turns[i].end, {limits.reach('first')}) AS end"
        )
    )
    both = union_all([summed.select("conv", "place", "end"), reaches], pad=True)
    merged = add_running_aggregates(
        both,
        ["conv"],
        ["end", "to"],
        2 * longest,
        next=RunningAggregate("min", "place", backward=True),
    )
    return merged.filter("to IS NOT NULL").selectExpr("conv", "to AS place", "next")


def _window_starts(steps: DataFrame) -> DataFrame:
    """The places that `next` leads to from the first turn. The steps double in length with every pass."""
    state = LoopState()
    steps = state.save(steps.withColumn("is_start", F.expr("place = 1")))
    while not (onward := steps.filter("is_start AND next IS NOT NULL")).isEmpty():
        reached = onward.selectExpr("conv", "next AS place", "true AS is_reached")
        further = steps.selectExpr("conv", "place AS next", "next AS after_next")
        joined = join_on(
            join_on(steps, reached, ["place", "conv"], "left"),
            further,
            ["next", "conv"],
            "left",
        )
        doubled = joined.selectExpr(
            "conv", "place", "after_next AS next", "is_start OR is_reached AS is_start"
        )
        steps = state.save(doubled)
    return steps.filter("is_start").select("conv", "place", "is_start")


def _assign_turns_to_windows(
    summed: DataFrame, limits: _WindowLimits, longest: int
) -> DataFrame:
    """Each turn with the start of its window as `section`, and again for each later window that might repeat it."""
    starts = _window_starts(_next_window_starts(summed, limits, longest))
    marked = join_on(summed, starts, ["place", "conv"], "left")
    fresh = add_running_aggregates(
        marked,
        ["conv"],
        ["place"],
        longest,
        section=RunningAggregate("max", "IF(is_start, place, NULL)"),
    )
    earlier = f"explode(sequence(place - {limits.history_turns}, place)) AS place"
    wanted = starts.selectExpr("conv", "place AS section", earlier).filter(
        "place < section"
    )
    return fresh.drop("is_start").unionByName(
        join_on(summed, wanted, ["place", "conv"])
    )


def _build_sections(
    turns: DataFrame, limits: _WindowLimits, section_turns: int
) -> DataFrame:
    """Arrays of `turns`: a short conversation, or one window of a long one behind the `lead_in` turns before it."""
    sizes = turns.groupBy("conv").count()
    longest = collect_scalar(sizes, "coalesce(max(count), 0)")
    parts = []
    if longest > section_turns:
        long = stage(sizes.filter(f"count > {section_turns}"))
        summed = stage(
            _with_prefix_sums(join_on(turns, long, ["conv"], "left_semi"), longest)
        )
        turns = join_on(turns, long, ["conv"], "left_anti")
        parts = [_assign_turns_to_windows(summed, limits, longest)]
    whole = _with_prefix_sums(turns, min(longest, section_turns)).withColumn(
        "section", F.lit(1)
    )
    return (
        union_all([whole, *parts])
        .groupBy("conv", "section")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct({_TURN_OFFSETS_SQL}, role, written))) AS turns"
            ),
            F.expr("int(count_if(place < section)) AS lead_in"),
            F.expr("min(system).written AS system"),
        )
    )


def format_conversations(
    conversations: DataFrame,
    budget: int = 2048,
    history_turns: int = 4,
    history_tokens: int = 512,
    section_turns: int = 512,
    tokens_col: str | None = None,
) -> DataFrame:
    """Cut rows of `conv_id`, `turn`, `role` and `text` into formatted windows of whole turns.

    A window takes as many new turns as `budget` allows. It starts with the conversation's first system turn, and
    repeats as much history as the budget and both history limits allow. A turn that is too long is not cut: its window
    is marked `over_budget`. `tokens_col` names a column of true token counts. Without one, a turn counts a token for
    each byte of its written form, which no byte-level tokenizer exceeds. A conversation of over `section_turns` turns
    is spread over many tasks, with the same result.

    Returns `conv_id`, `first_turn` (the place of the window's first new turn, from 0), `text`, `n_turns`, `n_repeated`
    (leading turns that an earlier window has), `n_tokens`, `over_budget` and `loss_spans`. The spans (`start` from 0
    and `length`, in code points) cover the text of the new assistant turns, so each is a target exactly once.

    A null text or role is empty, null turns come last, and the null `conv_id` is one conversation. Rows that tie on
    `turn` all stay, ordered by role and then by their written form. Other columns are left out; no rows give no rows.
    """
    if min(budget, section_turns) < 1 or min(history_turns, history_tokens) < 0:
        raise ValueError(
            "budget and section_turns must be positive, and the history limits not negative."
        )
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    written = _format_turn(role, text)
    tokens = F.coalesce(
        F.col(tokens_col) if tokens_col else F.lit(None), F.octet_length(written)
    ).cast("long")
    turns = conversations.select(
        F.col("conv_id").alias("conv"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        written.alias("written"),
        (F.greatest(tokens, F.lit(0)) + _DELIMITER_TOKEN_COUNT).alias("tokens"),
    )
    window = """struct(
        IF(turns[s.first].system_tokens > 0, array(system), array()) AS retained,
        slice(turns, s.first + 1, s.fresh - s.first).written AS history,
        slice(turns, s.fresh + 1, s.last - s.fresh + 1) AS fresh,
        1 + turns[s.first].system_tokens + turns[s.last].end - turns[s.first].start AS n_tokens)"""
    opening, closing = map(len, _ROLE_DELIMITERS["assistant"])
    loss_spans = f"""aggregate(
        fresh,
        struct(length(context) AS at, CAST(array() AS array<struct<start: int, length: int>>) AS spans),
        (done, t) -> struct(
            done.at + length(t.written) AS at,
            IF(t.role = 'assistant',
               array_append(done.spans,
                            struct(done.at + {opening} AS start, length(t.written) - {opening + closing} AS length)),
               done.spans) AS spans),
        done -> done.spans)"""
    limits = _WindowLimits(budget, history_turns, history_tokens)
    return (
        _build_sections(turns, limits, section_turns)
        .withColumn("spans", F.expr(limits.spans()))
        .selectExpr("conv", f"inline(transform(spans, s -> {window}))")
        .withColumn(
            "context", F.concat_ws("", F.lit(_BOS_TOKEN), "retained", "history")
        )
        .selectExpr(
            "conv AS conv_id",
            "fresh[0].place - 1 AS first_turn",
            "concat_ws('', context, fresh.written) AS text",
            "size(retained) + size(history) + size(fresh) AS n_turns",
            "size(retained) + size(history) AS n_repeated",
            "n_tokens",
            f"n_tokens > {budget} AS over_budget",
            f"{loss_spans} AS loss_spans",
        )
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read formatted windows back, to audit that every turn and every target is in them exactly once.

    Per `conv_id`: `n_turns`; `turns_sha256` of each role and text on lines of their own; `loss_chars` and `loss_sha256`
    of all text under the loss masks; `formatted_chars`; and `n_windows`. The null id is one conversation, and no
    windows give no rows. SHA-256 is sequential, so unlike formatting this holds each conversation in one row.
    """
    new_turns = F.filter(
        parse_turns(F.col("text")), lambda _, place: place >= F.col("n_repeated")
    )
    lines = F.transform(
        new_turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    targets = F.concat_ws("", extract_targets(F.col("text"), F.col("loss_spans")))
    read = F.sort_array(
        F.collect_list(
            F.struct("first_turn", lines.alias("lines"), targets.alias("targets"))
        )
    )
    return (
        windows.groupBy("conv_id")
        .agg(read.alias("read"), F.sum(F.length("text")).alias("formatted_chars"))
        .selectExpr(
            "conv_id",
            "bigint(size(flatten(read.lines))) AS n_turns",
            "sha2(concat_ws('', flatten(read.lines)), 256) AS turns_sha256",
            "bigint(length(concat_ws('', read.targets))) AS loss_chars",
            "sha2(concat_ws('', read.targets), 256) AS loss_sha256",
            "formatted_chars",
            "bigint(size(read)) AS n_windows",
        )
    )
