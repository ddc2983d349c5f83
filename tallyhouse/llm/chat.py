r"""Render conversations as training text that parses back to the same turns.

A turn is written as ``### role: text</turn>`` and a line break. Each turn is first written as it is and parsed again.
Where the parser does not return the same role and text, because they hold a control string or look like an escape, the
control strings are escaped with a backslash, which the parser undoes. Escapes exist for every control string, so the
second form always parses back.

Turns are ordered by their number, nulls first, then by role and text. Null roles and texts count as empty; repeated rows
are turns of their own; null conversation ids form one conversation. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

OPEN, COLON, CLOSE = "### ", ": ", "</turn>"
# What stands for the first character of a control string inside a role or text.
ESCAPES = {OPEN: "\\h", CLOSE: "\\l", COLON: "\\c"}


def _escape(text: Column, marks: tuple[str, ...]) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in marks:
        text = F.replace(text, F.lit(mark), F.lit(ESCAPES[mark] + mark[1:]))
    return text


def _unescape(text: Column) -> Column:
    def part(x: Column) -> Column:
        for mark, escape in ESCAPES.items():
            x = F.replace(x, F.lit(escape), F.lit(mark[0]))
        return x

    # Between doubled backslashes, every backslash starts one of the other escapes.
    return F.array_join(F.transform(F.split(text, r"\\\\"), part), "\\")


def _turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(COLON), text, F.lit(CLOSE + "\n"))


def parse(rendered: Column) -> Column:
    """The turns of a rendered conversation as an array of (role, text); a malformed turn has a null text."""
    def turn(piece: Column) -> Column:
        colon = F.instr(piece, COLON)
        body = F.substr(piece, colon + F.lit(len(COLON)))
        text = F.substring_index(body, CLOSE, 1)
        whole = (colon > 0) & (F.concat(text, F.lit(CLOSE + "\n")) == body)
        return F.struct(_unescape(F.substring_index(piece, COLON, 1)).alias("role"),
                        F.when(whole, _unescape(text)).alias("text"))

    return F.transform(F.split(F.substr(rendered, F.lit(len(OPEN) + 1)), OPEN), turn)


def _checked(line: Column) -> Column:
    """An escaped turn, parsed once more; the job fails rather than write one that does not read back."""
    back = F.to_json(parse(line)) == F.to_json(F.array(F.struct("role", "text")))
    return F.when(F.col("same") | back, line).otherwise(F.raise_error(F.lit("a turn does not parse back to its text")))


def render(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``text`` and ``loss_spans`` (start from 0 and length, in code points, of each assistant text).

    ``conversations`` has conv_id, turn, role and text. A conversation becomes one string, so it has to fit one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", F.col("turn").alias("turn"), role.alias("role"), text.alias("text"))
    plain = _turn(F.col("role"), F.col("text"))
    same = F.to_json(parse(plain)) == F.to_json(F.array(F.struct("role", "text")))
    safe_role = F.when(F.col("same"), F.col("role")).otherwise(_escape(F.col("role"), (OPEN, CLOSE, COLON)))
    safe_text = F.when(F.col("same"), F.col("text")).otherwise(_escape(F.col("text"), (OPEN, CLOSE)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    written = (turns.withColumn("same", same).withColumn("safe_role", safe_role).withColumn("safe_text", safe_text)
               .withColumn("line", _checked(_turn(F.col("safe_role"), F.col("safe_text"))))
               .withColumn("place", F.row_number().over(order)).withColumn("end", F.sum(F.char_length("line")).over(
                   order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    length = F.char_length("safe_text")
    span = F.struct((F.col("end") - length - len(CLOSE + "\n")).alias("start"), length.cast("long").alias("length"))
    lines = F.array_sort(F.collect_list(F.struct("place", "line", F.when(F.col("role") == "assistant", span).alias("span"))))
    return written.groupBy("conv_id").agg(lines.alias("lines")).select(
        "conv_id", F.array_join(F.transform("lines", lambda x: x["line"]), "").alias("text"),
        F.filter(F.transform("lines", lambda x: x["span"]), lambda s: s.isNotNull()).alias("loss_spans"))


def learned_text(rendered: Column, spans: Column) -> Column:
    """What the spans cover in a rendered conversation, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: _unescape(F.substr(rendered, s["start"].cast("int") + 1, s["length"].cast("int")))), "")


def digest(rendered: DataFrame) -> DataFrame:
    """What each rendered conversation holds, read back by the parser, and what its spans let a model learn from."""
    turns = rendered.select("conv_id", "text", parse(F.col("text")).alias("turns"), learned_text(F.col("text"), F.col("loss_spans")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"))
