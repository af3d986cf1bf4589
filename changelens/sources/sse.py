"""Server-sent-event (SSE) text captured from the feed, split into payloads.

A chunk's body holds whole frames separated by blank lines; lines end in LF
or CRLF. In a frame, lines starting with ':' are comments, a ``data:`` line
carries payload text (one space after the colon is dropped), and ``event:``,
``id:`` and ``retry:`` lines are ignored. A frame's payload is its data texts
joined by LF. Everything runs as Spark array expressions on the body column,
so chunks are split in parallel with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TOPIC = "changes"


def frame_lines(body: Column | str = "body") -> Column:
    """The body's frames (maximal runs of non-empty lines), each as an array of lines."""
    col = F.col(body) if isinstance(body, str) else body
    blocks = F.split(F.regexp_replace(col, "\r\n", "\n"), "\n\n+", -1)
    frames = F.transform(blocks, lambda b: F.filter(F.split(b, "\n", -1), lambda ln: ln != ""))
    return F.filter(frames, lambda fr: F.size(fr) > 0)


def frame_payload(lines: Column) -> Column:
    """A frame's payload: its data texts joined by LF, or null without a data line."""
    data = F.filter(lines, lambda ln: ln.startswith("data:"))
    texts = F.transform(data, lambda ln: F.regexp_replace(ln, "^data: ?", ""))
    return F.when(F.size(data) > 0, F.array_join(texts, "\n"))


def chunk_payloads(chunks: DataFrame) -> DataFrame:
    """One row per payload: chunk columns plus ``frame_no`` (1-based among payload
    frames) and ``value``. Frames without data, or with an empty payload, give nothing."""
    payloads = F.transform(frame_lines("body"), frame_payload)
    payloads = F.filter(payloads, lambda p: p.isNotNull() & (p != ""))
    cols = [c for c in chunks.columns if c != "body"]
    exploded = chunks.select(*cols, F.posexplode(payloads).alias("_pos", "value"))
    return exploded.select(*cols, (F.col("_pos") + 1).cast("int").alias("frame_no"), "value")


def extract_sse_payloads(chunks: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Keyless topic records from SSE chunks: chunk_id, frame_no, key, value, topic."""
    return chunk_payloads(chunks.select("chunk_id", "body")).select(
        "chunk_id", "frame_no", F.lit(None).cast("string").alias("key"), "value", F.lit(topic).alias("topic")
    )


def frame_stats(chunks: DataFrame) -> DataFrame:
    """Per chunk: frames, comment-only frames, payload frames, CRLF use and length."""
    frames = frame_lines("body")
    comment = F.filter(frames, lambda fr: F.forall(fr, lambda ln: ln.startswith(":")))
    payloads = F.filter(F.transform(frames, frame_payload), lambda p: p.isNotNull() & (p != ""))
    return chunks.select(
        "chunk_id", "capture",
        F.size(frames).cast("long").alias("frames"),
        F.size(comment).cast("long").alias("comment_frames"),
        F.size(payloads).cast("long").alias("payload_frames"),
        F.col("body").contains("\r\n").alias("crlf"),
        F.char_length("body").cast("long").alias("body_chars"),
    )
