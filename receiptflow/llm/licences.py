"""Licence scans: notices are matched to templates, and folders pass their licence down.

Passages that mention licensing are compared with notice templates by the cosine of their TF-IDF
vectors. A file without a notice of its own takes the licence of the nearest folder above it that
holds a licence file. Everything runs in Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from receiptflow.sources.tables import materialize

_GNU = ("This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
        "the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
_GNU_LICENCES = (
    ("GPL-2.0", "program", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "program", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "library", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "library", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "program", "Affero General Public License", "3", "19 November 2007"),
)
#: Usual wordings of licence notices, and the sentences and titles that mark the published headers and texts.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
            "Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    *((key, f"This work is licensed under the GNU {name}, version {version}.") for key, _, name, version, _ in _GNU_LICENCES),
    *((key, _GNU.format(what=what, name=name, version=version)) for key, what, name, version, _ in _GNU_LICENCES),
    *((key, f"GNU {name} Version {version}, {date}") for key, _, name, version, date in _GNU_LICENCES),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                     "following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
)
CUES = (r"(?i)licen[cs]e|copyright|permission is hereby|permission to use|redistribution and use|neither the name|public domain|spdx"
        r"|creative commons")
#: An SPDX line names its licence outright.
SPDX = r"(?i)SPDX-License-Identifier:\s*(\(?[a-z0-9][a-z0-9.+-]*\)?(?:\s+(?:OR|AND|WITH)\s+\(?[a-z0-9][a-z0-9.+-]*\)?)*)"
#: The clause that a three-clause text has beyond the two-clause one.
THIRD_CLAUSE = r"(?i)neither the name"
#: A line break inside a paragraph, with the comment marks of the next line.
WRAP = r"[ \t]*\r?\n[ \t]*(?:(?://+|/?\*+|#+|;+|--+|%+|>+)[ \t]+)?(?=[A-Za-z0-9(\"'])"
SENTENCE = r"\n|(?<=[.!?])\x20+(?=[A-Z])"
LICENCE_FILE = r"(?i)(^|/)(un)?(licen[cs]e|copying)([.-][^/]*)?$"
LEAST_COSINE = 0.6


def _terms(passage: Column) -> Column:
    return F.array_remove(F.split(F.lower(passage), r"[^a-z0-9.]+|\.(?![0-9])"), "")


def _score(passages: DataFrame) -> DataFrame:
    """(key, licence, score): the best template for every passage that reaches LEAST_COSINE.
    `passages` has distinct texts with a short key and how often each occurs (n); terms are weighed
    over all occurrences. Term rows carry the key, never the text, which may be a whole file."""
    templates = passages.sparkSession.createDataFrame(TEMPLATES, "licence string, template string")
    named = F.regexp_extract("passage", SPDX, 1)
    stated = passages.where(named != "").select("key", F.regexp_replace(named, "(?i)-only|-or-later|(?<=[0-9])[+]", "").alias("licence"), F.lit(1.0).alias("score"))
    passages = passages.where((named == "") | F.col("passage").isNull())
    terms = materialize(passages.select("key", "n", F.explode(_terms(F.col("passage"))).alias("term")).groupBy("key", "n", "term").agg(
        F.count(F.lit(1)).alias("tf")), "licences")
    total = passages.agg(F.sum("n").alias("total"))
    weights = terms.groupBy("term").agg(F.sum("n").alias("df"))
    idf = F.log((F.coalesce("total", F.lit(0)) + 1) / (F.coalesce("df", F.lit(0)) + 1)) + 1
    ours = terms.join(weights, "term").join(F.broadcast(total)).withColumn("w", F.col("tf") * idf)
    theirs = (templates.select("licence", "template", F.explode(_terms(F.col("template"))).alias("term"))
              .groupBy("licence", "template", "term").agg(F.count(F.lit(1)).alias("tf"))
              .join(weights, "term", "left").join(F.broadcast(total)).withColumn("t", F.col("tf") * idf))
    norms = theirs.groupBy("template").agg(F.sqrt(F.sum(F.col("t") ** 2)).alias("t_norm"))
    theirs = theirs.join(norms, "template").select("licence", "template", "term", (F.col("t") / F.col("t_norm")).alias("t"))
    norms = ours.groupBy("key").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    dots = ours.join(F.broadcast(theirs), "term").groupBy("key", "licence", "template").agg(F.sum(F.col("w") * F.col("t")).alias("dot"))
    return (dots.join(norms, "key").withColumn("score", F.col("dot") / F.col("norm")).where(F.col("score") >= LEAST_COSINE)
            .groupBy("key").agg(F.max(F.struct("score", "licence")).alias("best")).select("key", "best.licence", "best.score").unionByName(stated))


def scan_licences(files: DataFrame) -> DataFrame:
    """One row per row of `files` (doc_id, path, text): doc_id, path, licence, score, found and
    folder. `found` is 'notice' for a file's own notice, 'folder' for an inherited licence (then
    `folder` names its place) and null if there is none.

    A file's own licence is the one its SPDX line names, or that of its best passage: a line, or a
    sentence put together from wrapped lines. A licence file is also compared whole.
    Several licence files of a folder apply together, joined by OR. Null texts hold no notice, a
    file without a path inherits nothing. Rows that repeat share their result."""
    path = F.col("path")
    unwrapped = F.split(F.regexp_replace("text", WRAP, " "), SENTENCE)
    passages = F.filter(F.array_union(F.split("text", SENTENCE), unwrapped), lambda p: p.rlike(CUES))
    whole = F.when(path.rlike(LICENCE_FILE), F.array("text")).otherwise(F.array().cast("array<string>"))
    noted = materialize(files.where(F.col("text").rlike(CUES)).select(
        "doc_id", "path", F.explode(F.concat(passages, F.coalesce(whole, F.array().cast("array<string>")))).alias("passage"))
        .withColumn("key", F.md5("passage")), "licences")
    passages = materialize(noted.groupBy("key", "passage").agg(F.count(F.lit(1)).alias("n")), "licences")
    first = F.when(F.col("passage").rlike(SPDX), 2).when(F.col("passage").rlike(THIRD_CLAUSE) & (F.col("licence") == "BSD-3-Clause"), 1).otherwise(0)
    scored = materialize(_score(passages).join(passages, "key").select("key", first.alias("first"), "score", "licence"), "licences")
    own = materialize(noted.select("doc_id", "path", "key").join(scored, "key").groupBy("doc_id", "path").agg(F.max(F.struct("first", "score", "licence")).alias("own")), "licences")

    folder = F.regexp_replace(path, "/?[^/]*$", "")
    licensed = own.where(path.rlike(LICENCE_FILE)).groupBy(folder.alias("above")).agg(
        F.array_join(F.sort_array(F.collect_set("own.licence")), " OR ").alias("licence"))
    parts = F.split("folder", "/")
    steps = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.struct(i.alias("depth"), F.array_join(F.slice(parts, F.lit(1), i), "/").alias("above")))
    folders = files.select(folder.alias("folder")).where("folder is not null").distinct()
    inherited = (folders.select("folder", F.inline(steps)).join(licensed, "above").groupBy("folder")
                 .agg(F.max(F.struct("depth", "above", "licence")).alias("from")))

    ids = own.select(F.col("doc_id").alias("_id"), F.col("path").alias("_path"), "own")
    df = files.select("doc_id", "path", folder.alias("_folder"))
    df = df.join(ids, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("path").eqNullSafe(F.col("_path")), "left")
    df = df.join(inherited, F.col("_folder") == F.col("folder"), "left")
    mine = F.col("own").isNotNull()
    return df.select("doc_id", "path", F.coalesce("own.licence", "from.licence").alias("licence"), F.col("own.score").alias("score"),
                     F.when(mine, "notice").when(F.col("from").isNotNull(), "folder").alias("found"),
                     F.when(~mine, F.col("from.above")).alias("folder"))
