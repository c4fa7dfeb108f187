"""Find which of many terms a text contains.

Short term lists are written into one expression (see the callers).  Longer
ones would outgrow what an expression can hold, so they are searched
for all at once with an Aho-Corasick automaton, which reads each text once
however many terms there are.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Up to this many terms are inlined into one expression.
INLINE_TERMS = 300

# Terms of one automaton; a longer list takes several, each broadcast on its own.
BLOCK_TERMS = 200_000

_automata: dict[str, tuple] = {}   # of this Python worker


def _automaton(key: str, terms: list[str]) -> tuple:
    """The automaton over ``terms`` and the places of empty terms, which every text contains."""
    if key not in _automata:
        import ahocorasick

        places: dict[str, list[int]] = {}
        for place, term in enumerate(terms):
            places.setdefault(term, []).append(place)
        always = places.pop("", [])
        automaton = ahocorasick.Automaton()
        for term, own in places.items():
            automaton.add_word(term, own)
        automaton.make_automaton()
        _automata.clear()
        _automata[key] = automaton, always
    return _automata[key]


def _search(shared, kind: pa.DataType, schema: T.StructType):
    """A function of text columns that gives the rows of one broadcast block of terms."""
    @F.arrow_udf(T.ArrayType(schema))
    def search(*columns: pa.Array) -> pa.Array:
        key, words, rows = shared.value
        automaton, always = _automaton(key, words)
        out = []
        for own in zip(*(c.to_pylist() for c in columns)):
            places = set(always)
            if len(automaton):
                for text in own:
                    for _, hits in automaton.iter(text or ""):
                        places.update(hits)
            out.append([rows[p] for p in places])
        return pa.array(out, kind)

    return search


def contained_rows(terms: DataFrame, term: str, texts: list[Column], block: int = BLOCK_TERMS) -> Column:
    """The rows of ``terms`` whose column ``term`` occurs in any of the texts.

    Gives an array of structs, sorted by the first column of ``terms``.  Null
    terms match nothing and null texts contain nothing.  There is no limit to
    the number of terms: each block of them is collected and broadcast alone.
    """
    terms = terms.filter(F.col(term).isNotNull())
    spark = terms.sparkSession
    blocks = terms.count() // block + 1
    found = []
    for number in range(blocks):
        part = terms if blocks == 1 else terms.filter(F.pmod(F.xxhash64(term), F.lit(blocks)) == number)
        table = part.toArrow()
        shared = spark.sparkContext.broadcast((uuid.uuid4().hex, table.column(term).to_pylist(), table.to_pylist()))
        kind = pa.list_(pa.struct(list(table.schema)))
        found.append(_search(shared, kind, terms.schema)(*texts))
    return F.array_sort(F.concat(*found))
