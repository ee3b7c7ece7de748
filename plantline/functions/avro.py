"""Avro binary records as Spark column expressions.

Topic payloads carry one Avro binary record after a 5-byte header: byte
``0x00`` and the 4-byte big-endian id of the writer's schema.  Decoding and
encoding are built here from the schema JSON as ordinary Spark expressions
(``substring``, ``conv``, bit arithmetic, ``concat``), so they run inside the
JVM next to the scan, with no Python worker and no Avro module on the cluster.

Supported schemas are records (nested to any depth) of ``long``, ``int``,
``string``, ``bytes``, ``float``, ``double`` and ``boolean`` fields.  Fields and
records may be optional: a union of one type and null, in either order.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIMITIVES = ("long", "int", "string", "bytes", "float", "double", "boolean")

# Status codes of a decode step, kept small so they travel as one int column.
OK = 0
ENDS_EARLY = 1
BAD_LENGTH = 2
BAD_VARINT = 3
BAD_BRANCH = 4


@dataclass(frozen=True)
class Leaf:
    """One primitive value of a record, addressed by its dotted path.

    A ``union`` stands for the branch number that leads an optional value;
    ``null_first`` tells which branch is null.  What it makes optional is there
    only if, for every (slot, branch) in ``needs``, that slot chose that branch.
    """

    path: tuple[str, ...]
    type: str
    needs: tuple[tuple[int, int], ...] = ()
    null_first: bool = False


def leaves(schema: str | dict) -> list[Leaf]:
    """Primitive fields of a record schema in wire order (depth first)."""
    if isinstance(schema, str):
        schema = json.loads(schema)
    out: list[Leaf] = []

    def walk(node, prefix, needs):
        kind = node["type"] if isinstance(node, dict) else node
        if isinstance(kind, list):
            if len(kind) != 2 or kind.count("null") != 1:
                raise ValueError(f"unsupported Avro union at {'.'.join(prefix)}")
            null_first = kind[0] == "null"
            out.append(Leaf(prefix, "union", needs, null_first))
            walk(kind[int(null_first)], prefix, (*needs, (len(out) - 1, int(null_first))))
            return
        if isinstance(kind, dict):
            walk(kind, prefix, needs)
            return
        if kind == "record":
            for field in node["fields"]:
                walk(field["type"], prefix + (field["name"],), needs)
            return
        if kind not in PRIMITIVES:
            raise ValueError(f"unsupported Avro type {kind!r} at {'.'.join(prefix)}")
        out.append(Leaf(prefix, kind, needs))

    walk(schema, (), ())
    return out


# --------------------------------------------------------------------------
# Decoding
# --------------------------------------------------------------------------


def _chunk(value: Column, pos: Column, nbytes: int) -> Column:
    """``nbytes`` bytes from 1-based ``pos`` as one big-endian unsigned long.

    Bytes past the end of ``value`` read as zero; callers check lengths.
    """
    hexed = F.rpad(F.hex(value.substr(pos, F.lit(nbytes))), 2 * nbytes, "0")
    return F.conv(hexed, 16, 10).cast("long")


def _byte(chunk: Column, index: int, width: int) -> Column:
    return F.shiftright(chunk, 8 * (width - 1 - index)).bitwiseAND(F.lit(255))


def _swap32(chunk: Column) -> Column:
    """Reverse the byte order of a 4-byte chunk (little-endian wire words)."""
    out = F.lit(0).cast("long")
    for i in range(4):
        out = out.bitwiseOR(F.shiftleft(_byte(chunk, i, 4), 8 * i))
    return out


def _float_from_bits(bits: Column) -> Column:
    """IEEE-754 single from its 32 bits, widened exactly to double."""
    sign = F.shiftright(bits, 31).bitwiseAND(F.lit(1))
    exp = F.shiftright(bits, 23).bitwiseAND(F.lit(255))
    man = bits.bitwiseAND(F.lit(0x7FFFFF)).cast("double")
    mag = (
        F.when(exp == 255, F.when(man == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
        .when(exp == 0, man * F.pow(F.lit(2.0), F.lit(-149.0)))
        .otherwise((man + F.lit(float(1 << 23))) * F.pow(F.lit(2.0), (exp - 150).cast("double")))
    )
    return F.when(sign == 1, -mag).otherwise(mag)


def _double_from_words(lo: Column, hi: Column) -> Column:
    """IEEE-754 double from its low and high 32-bit words."""
    sign = F.shiftright(hi, 31).bitwiseAND(F.lit(1))
    exp = F.shiftright(hi, 20).bitwiseAND(F.lit(2047))
    man_l = F.shiftleft(hi.bitwiseAND(F.lit(0xFFFFF)), 32).bitwiseOR(lo)
    man = man_l.cast("double")
    mag = (
        F.when(exp == 2047, F.when(man_l == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
        .when(exp == 0, man * F.pow(F.lit(2.0), F.lit(-1074.0)))
        .otherwise((man + F.lit(float(1 << 52))) * F.pow(F.lit(2.0), (exp - 1075).cast("double")))
    )
    return F.when(sign == 1, -mag).otherwise(mag)


def _varint_len(a: Column, b: Column, max_bytes: int) -> Column:
    """Byte length of the varint whose first 10 bytes are chunks ``a``, ``b``.

    Null when no byte within ``max_bytes`` ends the varint.
    """
    out = None
    for k in range(max_bytes):
        byte = _byte(a, k, 5) if k < 5 else _byte(b, k - 5, 5)
        cond = byte < 128
        out = F.when(cond, F.lit(k + 1)) if out is None else out.when(cond, F.lit(k + 1))
    return out


def _varint_bits(a: Column, b: Column) -> Column:
    """Low 7 bits of each of the 10 bytes in chunks ``a``, ``b``, packed."""
    raw = F.lit(0).cast("long")
    for k in range(10):
        byte = _byte(a, k, 5) if k < 5 else _byte(b, k - 5, 5)
        raw = raw.bitwiseOR(F.shiftleft(byte.bitwiseAND(F.lit(127)), 7 * k))
    return raw


def _zigzag(packed: Column, length: Column) -> Column:
    """Zig-zag decoded value of the first ``length`` bytes of a packed varint."""
    mask = F.lit(-1).cast("long")
    for k in range(9, 0, -1):
        mask = F.when(length == k, F.lit((1 << (7 * k)) - 1).cast("long")).otherwise(mask)
    raw = packed.bitwiseAND(mask)
    return F.shiftrightunsigned(raw, 1).bitwiseXOR(-raw.bitwiseAND(F.lit(1)))


# Branch numbers are read like longs.
_TYPE_CODES = {"union": -1, "long": 0, "int": 1, "string": 2, "bytes": 3, "float": 4, "double": 5, "boolean": 6}


def decode_columns(
    df: DataFrame,
    value: str,
    layout: str,
    layouts: dict[int, list[Leaf]],
    start: int = 6,
    prefix: str = "_avro",
) -> tuple[DataFrame, int]:
    """Decode the record in ``df[value]`` starting at byte ``start``.

    ``layout`` names an int column choosing the row's entry in ``layouts``
    (null: not decoded).  Adds, for each leaf slot ``k``, the columns
    ``{prefix}_l{k}`` (long and boolean values), ``{prefix}_d{k}`` (float and
    double, widened exactly) and ``{prefix}_s{k}`` (strings, invalid UTF-8
    replaced by U+FFFD), plus ``{prefix}_status`` (0 when every field was read,
    else the first failure) and ``{prefix}_end`` (1-based position after the
    record, so the record fills the value exactly when it equals length + 1).
    Each field is read in a few small projections so positions never nest,
    and only the branches for the types that occur at a slot are generated.
    Returns the frame and the number of slots.
    """
    slots = max((len(v) for v in layouts.values()), default=0)
    v = F.col(value)
    n = F.octet_length(v)
    pos, st = f"{prefix}_pos", f"{prefix}_status"
    df = df.withColumn(pos, F.when(F.col(layout).isNotNull(), F.lit(start))).withColumn(
        st, F.when(F.col(layout).isNotNull(), F.lit(OK))
    )
    for k in range(slots):
        kinds = {lv[k].type for lv in layouts.values() if k < len(lv)}
        code = None
        for lid, lv in layouts.items():
            if k < len(lv):
                c = F.col(layout) == lid
                for slot, branch in lv[k].needs:
                    c = c & (F.col(f"{prefix}_l{slot}") == branch)
                t = F.lit(_TYPE_CODES[lv[k].type])
                code = F.when(c, t) if code is None else code.when(c, t)
        names = [f"{prefix}_{x}{k}" for x in ("t", "a", "b", "r", "z", "vl", "vv", "lo", "hi", "ok", "np")]
        tc, a, b, r, z, vl, vv, lo, hi, okc, npc = names
        p = F.col(pos)
        has_var = bool(kinds & {"union", "long", "int", "string", "bytes"})
        has_str = bool(kinds & {"string", "bytes"})
        has_float = "float" in kinds
        has_double = "double" in kinds
        df = df.withColumn(tc, F.when(F.col(st) == OK, code))
        live = F.col(tc).isNotNull()
        is_var = F.col(tc) <= 3
        is_str = (F.col(tc) == 2) | (F.col(tc) == 3)
        # Columns of one projection depend only on the previous ones.
        step = {a: F.when(live, _chunk(v, p, 5))}
        if has_var:
            step[b] = F.when(live & is_var, _chunk(v, p + 5, 5))
        if has_double:
            step[hi] = F.when(live & (F.col(tc) == 5), _swap32(_chunk(v, p + 4, 4)))
        df = df.withColumns(step)
        step = {}
        if has_var:
            step[r] = F.when(live & is_var, _varint_len(F.col(a), F.col(b), 10))
            step[z] = F.when(live & is_var, _varint_bits(F.col(a), F.col(b)))
        if has_float or has_double:
            step[lo] = F.when(live & ~is_var, _swap32(F.shiftright(F.col(a), 8)))
        if step:
            df = df.withColumns(step)
        if has_var:
            max_bytes = F.when(F.col(tc) == 1, F.lit(5)).otherwise(F.lit(10))
            df = df.withColumn(vl, F.when(F.col(r) <= max_bytes, F.col(r)))
            df = df.withColumn(vv, F.when(F.col(vl).isNotNull(), _zigzag(F.col(z), F.col(vl))))
        avail = n - p + 1
        status = F.when(~live, F.col(st))
        new_pos = F.when(~live, p)
        if has_var:
            str_start = p + F.col(vl)
            str_len = F.col(vv)
            status = status.when(is_var & F.col(vl).isNull(), F.lit(BAD_VARINT)).when(
                is_var & (F.col(vl) > avail), F.lit(ENDS_EARLY)
            )
            if "union" in kinds:
                status = status.when((F.col(tc) == _TYPE_CODES["union"]) & ~F.col(vv).isin(0, 1), F.lit(BAD_BRANCH))
            if has_str:
                status = status.when(is_str & (str_len < 0), F.lit(BAD_LENGTH)).when(
                    is_str & (str_len > n - str_start + 1), F.lit(ENDS_EARLY)
                )
                # A length that does not fit is refused above; it must not overflow here.
                new_pos = new_pos.when(is_str, F.try_add(str_start, str_len))
            new_pos = new_pos.when(is_var, p + F.col(vl))
        fixed = F.when(F.col(tc) == 4, 4).when(F.col(tc) == 5, 8).when(F.col(tc) == 6, 1)
        status = status.when(~is_var & (fixed > avail), F.lit(ENDS_EARLY)).otherwise(F.lit(OK))
        new_pos = new_pos.otherwise(p + fixed)
        df = df.withColumns({okc: live & (status == OK), npc: new_pos, st: status})
        good = F.col(okc)
        longs = F.lit(None).cast("long")
        if has_var:
            longs = F.when(good & (F.col(tc) <= 1), F.col(vv))
        if "boolean" in kinds:
            flag = F.shiftright(F.col(a), 32).bitwiseAND(F.lit(255))
            longs = longs.when(good & (F.col(tc) == 6), flag) if has_var else F.when(good & (F.col(tc) == 6), flag)
        doubles = F.lit(None).cast("double")
        if has_float:
            doubles = F.when(good & (F.col(tc) == 4), _float_from_bits(F.col(lo)))
        if has_double:
            dv = _double_from_words(F.col(lo), F.col(hi))
            doubles = doubles.when(good & (F.col(tc) == 5), dv) if has_float else F.when(good & (F.col(tc) == 5), dv)
        strings = F.lit(None).cast("string")
        if has_str:
            strings = F.when(good & is_str, F.make_valid_utf8(v.substr(str_start, str_len).cast("string")))
        keep = [c for c in df.columns if c not in names and c != pos]
        df = df.select(
            *keep,
            longs.alias(f"{prefix}_l{k}"),
            doubles.alias(f"{prefix}_d{k}"),
            strings.alias(f"{prefix}_s{k}"),
            F.col(npc).alias(pos),
        )
    df = df.withColumnRenamed(pos, f"{prefix}_end")
    return df, slots


def leaf_value(layouts: dict[int, list[Leaf]], layout: str, pick, kind: str, prefix: str = "_avro") -> Column:
    """Column holding, per row, the leaf that ``pick(leaves)`` selects.

    ``pick`` returns a slot index (or None) for a layout's leaf list; ``kind``
    is ``"l"`` (long), ``"d"`` (double) or ``"s"`` (string).
    """
    out = None
    for lid, lv in layouts.items():
        k = pick(lv)
        if k is None:
            continue
        cond = F.col(layout) == lid
        val = F.col(f"{prefix}_{kind}{k}")
        if kind == "d" and lv[k].type in ("long", "int"):
            val = F.col(f"{prefix}_l{k}").cast("double")
        out = F.when(cond, val) if out is None else out.when(cond, val)
    if out is None:
        return F.lit(None)
    return out


def slot_of(path: tuple[str, ...]):
    """Leaf picker for an exact dotted path."""

    def pick(lv):
        for i, leaf in enumerate(lv):
            if leaf.path == path and leaf.type != "union":
                return i
        return None

    return pick


def slot_under(prefix: tuple[str, ...], index: int = 0):
    """Leaf picker for the ``index``-th leaf below record ``prefix``."""

    def pick(lv):
        found = [i for i, leaf in enumerate(lv) if leaf.path[: len(prefix)] == prefix and len(leaf.path) > len(prefix) and leaf.type != "union"]
        return found[index] if index < len(found) else None

    return pick


# --------------------------------------------------------------------------
# Encoding
# --------------------------------------------------------------------------


def _hex_byte(b: Column) -> Column:
    return F.lpad(F.hex(b), 2, "0")


def varint(n: Column) -> Column:
    """Zig-zag varint bytes of a long column, as hex text."""
    z = F.shiftleft(n.cast("long"), 1).bitwiseXOR(F.shiftright(n.cast("long"), 63))
    length = None
    for k in range(1, 10):
        cond = F.shiftrightunsigned(z, 7 * k) == 0
        length = F.when(cond, F.lit(k)) if length is None else length.when(cond, F.lit(k))
    length = length.otherwise(F.lit(10))
    parts = []
    for k in range(10):
        seven = F.shiftrightunsigned(z, 7 * k).bitwiseAND(F.lit(127))
        parts.append(_hex_byte(F.when(F.lit(k) < length - 1, seven.bitwiseOR(F.lit(128))).otherwise(seven)))
    return F.concat(*parts).substr(F.lit(1), length * 2)


def _le_hex(bits: Column, nbytes: int) -> Column:
    return F.concat(*[_hex_byte(F.shiftright(bits, 8 * i).bitwiseAND(F.lit(255))) for i in range(nbytes)])


def _float_bits(x: Column) -> Column:
    """IEEE-754 single bits of a double that holds a single exactly."""
    size = F.abs(x)
    # Singles next to a power of two differ from it by more than the sum added here.
    exponent = F.greatest(F.floor(F.log2(size) + 1e-10), F.lit(-126).cast("long"))
    exponent = F.coalesce(exponent, F.lit(-126).cast("long"))
    mantissa = (size / F.pow(F.lit(2.0), exponent.cast("double")) * float(1 << 23)).cast("long")
    bits = F.when(F.isnan(x), 0x7FC00000).when(size == float("inf"), 0x7F800000).otherwise(F.shiftleft(exponent + 126, 23) + mantissa)
    negative = F.when(x == 0, x.cast("string").startswith("-")).otherwise((x < 0) & ~F.isnan(x))
    return F.when(x.isNotNull(), bits.cast("long") + F.when(negative, 1 << 31).otherwise(0))


def _hex_field(col: Column, kind: str) -> Column:
    if kind in ("long", "int"):
        return varint(col)
    if kind == "boolean":
        return F.when(col, F.lit("01")).otherwise(F.lit("00"))
    if kind == "float":
        return _le_hex(_float_bits(col.cast("float").cast("double")), 4)
    if kind == "double":
        bits = F.call_function("reflect", F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"), col.cast("double"))
        return F.when(col.isNotNull(), _le_hex(bits.cast("long"), 8))
    if kind == "string":
        raw = col.cast("string").cast("binary")
        return F.concat(varint(F.octet_length(raw)), F.hex(raw))
    if kind == "bytes":
        raw = col.cast("binary")
        return F.concat(varint(F.octet_length(raw)), F.hex(raw))
    raise ValueError(kind)


def encode_record(schema: str | dict, values: dict[str, Column]) -> Column:
    """Avro binary body of ``schema`` as a binary column.

    ``values`` maps each leaf's dotted path (``"data.pressure"``) to a column.  A null
    makes an optional field null; optional records are always written.
    """
    parts = []
    found = leaves(schema)
    optional = {leaf.path for leaf in found if leaf.type == "union"}
    for leaf in found:
        name = ".".join(leaf.path)
        if leaf.type == "union":
            branch = F.lit(int(leaf.null_first))
            parts.append(varint(F.when(values[name].isNull(), 1 - branch).otherwise(branch) if name in values else branch))
            continue
        if name not in values:
            raise KeyError(f"no column for field {name}")
        written = _hex_field(values[name], leaf.type)
        parts.append(F.coalesce(written, F.lit("")) if leaf.path in optional else written)
    return F.unhex(F.concat(*parts))


def frame(schema_id: int | Column, body: Column) -> Column:
    """Prefix ``body`` with the magic byte and the 4-byte big-endian schema id."""
    sid = schema_id if isinstance(schema_id, Column) else F.lit(schema_id)
    header = F.unhex(F.concat(F.lit("00"), F.lpad(F.hex(sid.cast("long")), 8, "0")))
    return F.concat(header, body)
