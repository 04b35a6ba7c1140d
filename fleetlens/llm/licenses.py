"""License detection with an ordered set of signatures.

Signatures cover identifiers, links, names, short names and the characteristic
sentences of license texts.  Each is a regular expression with a label, a
keyword that is part of every match, so that other texts can skip it, and a
priority.  Overlapping detections are resolved by priority and containment: a
detection inside another one of equal or higher priority is dropped, so "GNU
Lesser General Public License" does not also report the GPL.  Of two with the
same span and priority the one listed first stays; specific licenses stand
before general ones.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.text import NOT_TERM, TERM, let, match_spans, term_count, text_or_empty, unused_name
from fleetlens.tables import read_table

# In names, a blank stands for any separators and ~ for separators or none.
# label, keyword, name as it stands in prose, SPDX identifier, address of its canonical page if there is one
LICENSES = (
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", "AGPL-[0-9.]+", r"gnu\.org/licenses/agpl"),
    ("lgpl", "gpl", r"(?:gnu )?l(?:esser )?gpl(?:~v?(?:ersion)?~[0-9]+(?:\.[0-9]+)*)?", "LGPL-[0-9.]+", r"gnu\.org/licenses/lgpl"),
    ("lgpl", "lesser", r"(?:gnu )?(?:lesser|library) general public licen[cs]e", "LGPL-[0-9.]+", r"gnu\.org/copyleft/lesser"),
    ("gpl", "general", r"(?:gnu )?general public licen[cs]e", "GPL-[0-9.]+", r"gnu\.org/copyleft/gpl"),
    ("gpl", "gpl", r"(?:gnu )?gpl(?:~v?(?:ersion)?~[0-9]+(?:\.[0-9]+)*)?", "GPL-[0-9.]+", r"gnu\.org/licenses/gpl"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[cs]e", "GFDL-[0-9.]+", r"gnu\.org/licenses/fdl"),
    ("apache", "apache", r"apache (?:software )?licen[cs]e", "Apache-[0-9.]+", r"apache\.org/licenses"),
    ("mit", "mit", r"mit licen[cs]e", "MIT", r"opensource\.org/licenses/mit"),
    ("bsd", "bsd", r"(?:[0234]~clause )?bsd(?: [0234]~clause)? licen[cs]e", "BSD-[0-9]-Clause", r"opensource\.org/licenses/bsd"),
    ("isc", "isc", r"isc licen[cs]e", "ISC", r"opensource\.org/licenses/isc"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", "MPL-[0-9.]+", r"mozilla\.org/mpl"),
    ("epl", "eclipse", r"eclipse public licen[cs]e", "EPL-[0-9.]+", r"eclipse\.org/legal/epl"),
    ("edl", "eclipse", r"eclipse distribution licen[cs]e", "BSD-3-Clause", r"eclipse\.org/org/documents/edl"),
    ("cddl", "development", r"common development and distribution licen[cs]e", "CDDL-[0-9.]+", r"opensource\.org/licenses/cddl"),
    ("cpl", "common", r"common public licen[cs]e", "CPL-[0-9.]+", r"opensource\.org/licenses/cpl"),
    ("eupl", "european", r"european union public licen[cs]e", "EUPL-[0-9.]+", r"joinup\.ec\.europa\.eu/.{0,40}eupl"),
    ("artistic", "artistic", r"artistic licen[cs]e", "Artistic-[0-9.]+", r"opensource\.org/licenses/artistic"),
    ("boost", "boost", r"boost software licen[cs]e", "BSL-[0-9.]+", r"boost\.org/license"),
    ("zlib", "zlib", r"zlib(?:/libpng)? licen[cs]e", "Zlib", r"zlib\.net/zlib_license"),
    ("unlicense", "unlicense", r"the unlicense", "Unlicense", r"unlicense\.org"),
    ("wtfpl", "wtfpl", r"wtfpl", "WTFPL", r"wtfpl\.net"),
    ("python", "python", r"python software foundation licen[cs]e", "PSF-[0-9.]+|Python-[0-9.]+", r"python\.org/.{0,20}license"),
    ("php", "php", r"php licen[cs]e", "PHP-[0-9.]+", r"php\.net/license"),
    ("ruby", "ruby", r"ruby licen[cs]e", "Ruby", r"ruby-lang\.org/.{0,20}license"),
    ("ofl", "font", r"(?:sil )?open font licen[cs]e", "OFL-[0-9.]+", r"scripts\.sil\.org/ofl"),
    ("odbl", "database", r"open database licen[cs]e", "ODbL-[0-9.]+", r"opendatacommons\.org/licenses/odbl"),
    ("pddl", "dedication", r"public domain dedication and licen[cs]e", "PDDL-[0-9.]+", r"opendatacommons\.org/licenses/pddl"),
    ("cc0", "cc0", r"cc0", "CC0-[0-9.]+", r"creativecommons\.org/publicdomain/zero"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd", "CC-BY-NC-ND-[0-9.]+", r"creativecommons\.org/licenses/by-nc-nd"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa", "CC-BY-NC-SA-[0-9.]+", r"creativecommons\.org/licenses/by-nc-sa"),
    ("cc-by-nc", "cc", r"cc by nc", "CC-BY-NC-[0-9.]+", r"creativecommons\.org/licenses/by-nc"),
    ("cc-by-nd", "cc", r"cc by nd", "CC-BY-ND-[0-9.]+", r"creativecommons\.org/licenses/by-nd"),
    ("cc-by-sa", "cc", r"cc by sa", "CC-BY-SA-[0-9.]+", r"creativecommons\.org/licenses/by-sa"),
    ("cc-by", "cc", r"cc by", "CC-BY-[0-9.]+", r"creativecommons\.org/licenses/by"),
    ("cc", "creative", r"creative commons (?!attribution)(?:[a-z-]+ ){0,6}licen[cs]e", "CC-[A-Z-]+", r"creativecommons\.org"),
    ("proprietary", "reserved", r"all rights reserved", "LicenseRef-Proprietary", ""),
)
_VERSION = r"~v?(?:ersion)?~[0-9]+(?:\.[0-9]+)*"
# label, keyword, further names that need no context
OTHER_NAMES = (
    ("agpl", "agpl", rf"(?:gnu )?agpl(?:{_VERSION})?"),
    ("bsd", "bsd", r"bsd~[0234]~clause|[0234]~clause~bsd"),
    ("mpl", "mpl", rf"mpl{_VERSION}"),
    ("cddl", "cddl", rf"cddl(?:{_VERSION})?"),
    ("eupl", "eupl", rf"eupl(?:{_VERSION})?"),
    ("odbl", "odbl", rf"odbl(?:{_VERSION})?"),
    ("cc-by-nc-nd", "creative", r"creative commons attribution non~commercial no~deriv(?:ative)?s(?: works)?"),
    ("cc-by-nc-sa", "creative", r"creative commons attribution non~commercial share~alike"),
    ("cc-by-nc", "creative", r"creative commons attribution non~commercial"),
    ("cc-by-nd", "creative", r"creative commons attribution no~deriv(?:ative)?s(?: works)?"),
    ("cc-by-sa", "creative", r"creative commons attribution share~alike"),
    ("cc-by", "creative", r"creative commons attribution"),
)
# label, keyword, names that mean a license only in a statement
SHORT_NAMES = (
    ("apache", "apache", rf"apache(?:{_VERSION})?"),
    ("mit", "mit", r"mit"),
    ("mit", "expat", r"expat"),
    ("bsd", "bsd", r"bsd"),
    ("isc", "isc", r"isc"),
    ("mpl", "mpl", r"mpl"),
    ("epl", "epl", rf"epl(?:{_VERSION})?"),
    ("boost", "bsl", r"bsl~1\.0"),
    ("boost", "boost", r"boost"),
    ("zlib", "zlib", r"zlib"),
    ("unlicense", "unlicense", r"unlicense"),
    ("python", "psf", r"psf(?:l)?"),
    ("ofl", "ofl", rf"(?:sil )?ofl(?:{_VERSION})?"),
)
# label, keyword, sentence of the license text or of its notice
SENTENCES = (
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation"),
    ("boost", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("ofl", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("isc", "hereby", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "hereby", "for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("apache", "writing", "agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("eupl", "writing", "agreed to in writing software distributed under the licence is distributed on an as is basis"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("artistic", "semblance", "the copyright holder maintains some semblance of artistic control"),
    ("python", "psf", "psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("cc0", "deed", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("wtfpl", "fuck", "do what the fuck you want to"),
)
# How a name turns into a statement; {0} is the name.
STATEMENT = (
    r"(?:(?:(?:licen[cs]ed|released|distributed|available|published|provided) under|subject to|governed by|covered by|under the terms of) "
    r"(?:the )?(?:terms of )?(?:version [0-9.]+ of )?(?:the )?|licen[cs]e~:~(?:the )?)(?:{0})|(?:{0}) licen[cs]ed"
)


@dataclass(frozen=True)
class Signature:
    label: str
    keyword: str
    pattern: str
    priority: int
    place: int = 0  # in the list of all signatures


def _whole_words(pattern: str) -> str:
    """Case-insensitive, at word boundaries, with any separators where the pattern has a blank, or none where it has ~."""
    spaced = pattern.replace(" ", NOT_TERM + "+").replace("~", NOT_TERM + "*")
    return f"(?i)(?<!{TERM})(?:{spaced})(?!{TERM})"


def signatures() -> list[Signature]:
    """The rules in order: identifiers and links, names and statements with them, license texts.

    In texts with identifiers, those behind an operator count too, as in `(MIT OR Apache-2.0) AND ISC`.
    """
    before = rf"(?:(?i:SPDX-License-Identifier:)[ \t(]*+|(?<!{TERM})(?:OR|AND|WITH)[ \t(]++)"
    rules = []
    for label, keyword, name, spdx, page in LICENSES:
        rules.append(Signature(label, "spdx", f"{before}(?i:{spdx})(?![0-9A-Za-z.])", 1))
        if page:
            rules.append(Signature(label, page.split("\\")[0], f"(?i)https?://(?:www\\.)?{page}[^\\s\"'<>]*", 1))
    names = [rule[:3] for rule in LICENSES] + list(OTHER_NAMES)
    rules += [Signature(label, keyword, _whole_words(name), 3) for label, keyword, name in names]
    rules += [Signature(label, keyword, _whole_words(STATEMENT.format(name)), 2) for label, keyword, name in [*names, *SHORT_NAMES]]
    rules += [Signature(label, keyword, _whole_words(sentence), 2) for label, keyword, sentence in SENTENCES]
    return [replace(rule, place=place) for place, rule in enumerate(rules)]


BASE = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}


def _phrase(words: str) -> str:
    return _whole_words(words)


def _detections(text: Column, lowered: Column) -> Column:
    """array<struct<start,last,priority,place,label>> of all signatures, contained ones dropped."""
    none = "array<struct<start:int,last:int,priority:int,place:int,label:string>>"
    by_keyword: dict[str, list[Column]] = {}
    for rule in signatures():
        by_keyword.setdefault(rule.keyword, []).append(F.struct(*[F.lit(v).alias(k) for k, v in vars(rule).items()]))
    groups = F.array(*[F.struct(F.lit(k).alias("keyword"), F.array(*rules).alias("rules")) for k, rules in by_keyword.items()])
    rules = F.flatten(F.transform(F.filter(groups, lambda g: F.contains(lowered, g["keyword"])), lambda g: g["rules"]))

    def found(rule: Column) -> Column:
        return F.transform(
            match_spans(text, rule["pattern"]),
            lambda m: F.struct(m["start"], (-m["end"]).alias("last"), rule["priority"], rule["place"], rule["label"]),
        )

    def scan(kept: Column, d: Column) -> Column:
        inside = F.exists(kept, lambda k: (k["last"] <= d["last"]) & (k["priority"] <= d["priority"]))
        return F.when(inside, kept).otherwise(F.concat(kept, F.array(d))).cast(none)

    everything = F.sort_array(
        F.flatten(F.transform(rules, found))
    )
    return F.aggregate(everything, F.array().cast(none), scan)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Adds license detections to each row of `docs` (column `text`).

    `detections` lists start, end, priority and label of each detection that
    no other one suppresses, in text order; `n_words`, `n_base`,
    `first_word`, `last_word` and `base_labels` describe where the three most
    common license names stand, in words; `labels` joins both; `score` is 1
    for an explicit identifier or link, 0.8 for a license statement or text, 0.5 for a
    bare name and 0 without any.  A null text counts as empty.
    """
    text = text_or_empty()

    def places(label: str) -> Column:
        words = len(BASE[label].split())
        return let(
            F.split(text, _phrase(BASE[label])),
            lambda parts: F.when(
                F.size(parts) > 1,
                F.struct(
                    F.lit(label).alias("label"),
                    (F.size(parts) - 1).cast("long").alias("n"),
                    term_count(parts[0]).alias("first"),
                    (term_count(text) - term_count(F.element_at(parts, -1)) - words).alias("last"),
                ),
            ),
        )

    base = F.when(F.contains(F.lower(text), F.lit("license")), F.array_compact(F.array(*[places(label) for label in BASE])))
    found = let(F.lower(text), lambda lowered: _detections(text, lowered))
    names, rules = unused_name(docs, "names"), unused_name(docs, "rules")
    scanned = docs.withColumns({"n_words": term_count(text), names: base, rules: found})
    base_labels = F.transform(names, lambda b: b["label"])
    all_labels = F.concat(F.coalesce(base_labels, F.array().cast("array<string>")), F.transform(rules, lambda d: d["label"]))
    joined = lambda labels: F.coalesce(F.array_join(F.array_sort(F.array_distinct(labels)), ","), F.lit(""))
    best = F.array_min(F.transform(rules, lambda d: d["priority"]))
    return scanned.withColumns(
        {
            "n_base": F.coalesce(F.aggregate(names, F.lit(0).cast("long"), lambda n, b: n + b["n"]), F.lit(0)).cast("long"),
            "first_word": F.array_min(F.transform(names, lambda b: b["first"])),
            "last_word": F.array_max(F.transform(names, lambda b: b["last"])),
            "base_labels": joined(base_labels),
            "labels": joined(all_labels),
            "score": F.when(best == 1, 1.0).when(best == 2, 0.8).when((best == 3) | (F.size(names) > 0), 0.5).otherwise(0.0),
            "detections": F.transform(
                rules,
                lambda d: F.struct(d["start"].alias("start"), (-d["last"]).alias("end"), d["priority"].alias("priority"), d["label"].alias("label")),
            ),
        }
    ).drop(names, rules)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and labels of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).drop("text", "detections")
