"""Licence recognition by sentences.

A text is cut into sentences, each is normalised and looked up among known
licence sentences, and the sequence of their identifiers is matched against
rules: a rule names sentences that must follow each other, others between them
being allowed. Everything is a column expression over one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known licence sentences by identifier, as they are published.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "artistic-grant": "This program is free software; you can redistribute it and/or modify it under the terms of the the Artistic License (2.0).",
    "boost-notice": "Distributed under the Boost Software License, Version 1.0.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "cc0-waiver": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
    "cddl-notice": "The contents of this file are subject to the terms of the Common Development and Distribution License, Version 1.0 only (the \"License\").",
    "epl1-notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    "epl2-notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "eupl-notice": "Licensed under the EUPL, Version 1.2 or - as soon they will be approved by the European Commission - subsequent versions of the EUPL (the \"Licence\"); You may not use this work except in compliance with the Licence.",
    "mit0-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so.",
    "mpl11-notice": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License.",
    "ofl-notice": "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "postgresql-grant": "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted, provided that the above copyright notice and this paragraph and the following two paragraphs appear in all copies.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "wtfpl-grant": "You can redistribute it and/or modify it under the terms of the Do What The Fuck You Want To Public License, Version 2, as published by Sam Hocevar.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
}

#: GNU licences whose notices differ in name and version only: name in the notice, start of the identifier, versions.
GNU = (("General", "GPL", ("2", "3")), ("Lesser General", "LGPL", ("2.1", "3")), ("Affero General", "AGPL", ("3",)))

#: Licence, and the sentences that show it, in their order. A licence can have several rules.
RULES = (
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-grant", "mit-condition")),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-grant",)),
    ("Apache-2.0", ("apache-copy",)),
    ("GPL-3.0", ("gpl3-notice",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("MPL-2.0", ("mpl-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("0BSD", ("0bsd-grant",)),
    ("Artistic-2.0", ("artistic-grant",)),
    ("BSL-1.0", ("boost-notice",)),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising")),
    ("CC0-1.0", ("cc0-waiver",)),
    ("CDDL-1.0", ("cddl-notice",)),
    ("EPL-1.0", ("epl1-notice",)),
    ("EPL-2.0", ("epl2-notice",)),
    ("EUPL-1.2", ("eupl-notice",)),
    ("MIT-0", ("mit0-grant",)),
    ("MPL-1.1", ("mpl11-notice",)),
    ("OFL-1.1", ("ofl-notice",)),
    ("PostgreSQL", ("postgresql-grant",)),
    ("Unlicense", ("unlicense-grant",)),
    ("WTFPL", ("wtfpl-grant",)),
    ("Zlib", ("zlib-grant",)),
)


def _gnu_notices() -> tuple[dict[str, str], tuple[tuple[str, tuple[str, ...]], ...]]:
    """Sentences and rules of the GNU licences, for one version only and for later ones too."""
    begin = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU"
    sentences, rules = {}, []
    for title, short, versions in GNU:
        for version in versions:
            full = version if "." in version else f"{version}.0"
            published = f"{begin} {title} Public License as published by the Free Software Foundation"
            notices = {
                "or-later": [f"{published}, either version {version} of the License, or (at your option) any later version."],
                "only": [
                    f"{published}, version {version}.",
                    f"{published}, version {version} of the License.",
                    f"{begin} {title} Public License version {version} as published by the Free Software Foundation.",
                ],
            }
            for scope, wordings in notices.items():
                for k, wording in enumerate(wordings):
                    name = f"{short}-{full}-{scope}-{k + 1}".lower()
                    sentences[name] = wording
                    rules.append((f"{short}-{full}-{scope}", (name,)))
    return sentences, tuple(rules)


_GNU_SENTENCES, _GNU_RULES = _gnu_notices()
SENTENCES |= _GNU_SENTENCES
RULES += _GNU_RULES

#: A rule's licence isn't reported where one that contains it is.
CONTAINED = {"BSD-2-Clause": ("BSD-3-Clause", "BSD-4-Clause"), "BSD-3-Clause": ("BSD-4-Clause",)}

#: A line that names licences by their identifiers, joined by AND or OR; an exception follows WITH.
SPDX = r"SPDX-License-Identifier:[ \t]*+([^\r\n]*+)"

#: Every sentence holds one of these, in any case; texts without them aren't cut up.
MARKS = ("licens", "permission", "redistribut", "warranty", "public domain")

#: What makes a line a comment in source files.
_COMMENT = r"(?m)^[ \t]*+(?:/\*++|\*++/?|//++|#++|--++|;++|%++|<!--)"
#: A line that names who holds the rights, not one of a sentence about copyright.
_COPYRIGHT = (
    r"(?m)^[ \t]*+((?:Copyright(?!\s+(?i:notice|holder|owner|law|licen))|(?i:copyright\s*(?:\(c\)|\u00a9|[0-9]{4}))"
    r"|(?i:\(c\)|\u00a9)\s*[0-9]{4})[^\n]*+)"
)
#: Sentences end at a full stop, which "v." isn't, at a blank line unless an address follows, or at the colon before a list of conditions.
_END = r"(?<=[.!?])(?<! v\.)\s+|(?<=(?:conditions|met|restrictions|acknowledgement):)\s+|(?<!License at\s{0,20})\n\s*\n"
#: A licence line can also follow a line that lacks a full stop.
_LINE = r"\n"


#: Whose names may not be used, which can hold a full stop.
_HOLDER = r"(?is)(neither\s+the\s+names?\s+of)\s.{1,200}?\snor\s+the\s+names?\s+of\s+(?:\w+\s+)?contributors"


def normalised(sentence: Column) -> Column:
    """Lower case, every run of other signs than letters and digits as one space, and any free program as "this program"."""
    plain = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(plain, "^.{1,80}? is free software you can ", "this program is free software you can ")


def _uncommented(text: Column) -> Column:
    """The text without comment signs at line starts, with copyright lines set apart and any holder as "the copyright holder"."""
    apart = F.regexp_replace(F.regexp_replace(text, _COMMENT, ""), _COPYRIGHT, "\n\n$1\n\n")
    return F.regexp_replace(apart, _HOLDER, "$1 the copyright holder nor the names of its contributors")


def _declared(text: Column) -> Column:
    """The licences that identifier lines name."""
    lines = F.regexp_extract_all(text, F.lit(SPDX), F.lit(1))
    words = F.flatten(F.transform(lines, lambda x: F.regexp_extract_all(F.regexp_replace(x, r"\bWITH\s+\S+", ""), F.lit(r"[A-Za-z0-9][A-Za-z0-9.+-]*"), F.lit(0))))
    return F.filter(words, lambda w: ~w.isin("AND", "OR", "WITH"))


def _sequence(text: Column, cut: str, known: Column) -> Column:
    found = F.transform(F.split(text, cut), lambda s: F.element_at(known, normalised(s)))
    return F.filter(found, lambda s: s.isNotNull())


def recognise_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every document with ``license_sentences``, the known ones in their order, and ``licenses``, sorted.

    Sentences are looked for both across line ends and line by line. Licences
    that SPDX lines name count too. A null or empty text has neither. Columns of
    these names are replaced.
    """
    spelled = docs.sparkSession.range(1).select(*(normalised(F.lit(s)).alias(k) for k, s in SENTENCES.items())).first().asDict()
    known = F.create_map(*(F.lit(x) for name, sentence in spelled.items() for x in (sentence, name)))
    lowered = F.lower(F.col(text))
    marked = F.lit(False)
    for mark in MARKS:
        marked = marked | lowered.contains(mark)
    none = F.array().cast("array<string>")
    out = docs.select(
        *(c for c in docs.columns if c not in ("license_sentences", "licenses")),
        F.when(marked, F.array(_sequence(_uncommented(F.col(text)), _END, known), _sequence(F.col(text), _LINE, known)))
        .otherwise(F.array(none, none))
        .alias("_sequences"),
        F.when(lowered.contains("spdx-license-identifier"), _declared(F.col(text))).otherwise(none).alias("_declared"),
    )

    def shows(names: tuple[str, ...]) -> Column:
        pattern = "%" + "%".join(f"|{name}|" for name in names) + "%"
        return F.exists("_sequences", lambda s: F.concat(F.lit("|"), F.array_join(s, "||"), F.lit("|")).like(pattern))

    by_license: dict[str, Column] = {}
    for license_, names in RULES:
        by_license[license_] = by_license[license_] | shows(names) if license_ in by_license else shows(names)
    for part, wholes in CONTAINED.items():
        for whole in wholes:
            by_license[part] = by_license[part] & ~by_license[whole]
    found = F.array_compact(F.array(*(F.when(rule, F.lit(name)) for name, rule in sorted(by_license.items()))))
    longer = F.when(F.size(F.col("_sequences")[0]) >= F.size(F.col("_sequences")[1]), F.col("_sequences")[0]).otherwise(
        F.col("_sequences")[1]
    )
    any_known = F.exists("_sequences", lambda s: F.size(s) > 0)
    return out.select(
        *(c for c in out.columns if c not in ("_sequences", "_declared")),
        longer.alias("license_sentences"),
        F.array_sort(F.array_union(F.when(any_known, found).otherwise(none), "_declared")).alias("licenses"),
    )
