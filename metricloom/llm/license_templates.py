"""Templates for standard license notices, labeled by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    """One wording of a license notice. Matching ignores case, punctuation and line breaks."""

    license: str
    wording: str


# License names as they appear in one-line notices.
_LICENSE_NAMES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "CC0-1.0": "CC0 1.0",
}

# Creative Commons abbreviations mapped to their full names.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# The recommended GNU license header, and the name and version to substitute for each license.
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version."""
_GNU = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

# Clauses that grant or reserve rights in non-GNU licenses.
_GRANTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "LicenseRef-BSD-Style": """Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# Common short names for licenses.
_SHORT_NAMES = [
    ("MIT", "MIT"),
    ("Apache-2.0", "Apache 2.0"),
    ("Apache-2.0", "the Apache 2.0 License"),
    ("MPL-2.0", "the MPL 2.0"),
    *(
        (spdx_id, f"the {spdx_id.partition('-')[0]}{suffix}")
        for spdx_id, (_, version) in _GNU.items()
        for suffix in (f"v{version}", f" v{version}", f"-{spdx_id.partition('-')[2]}")
    ),
]

_LICENSE_NAME_PAIRS = [
    *_LICENSE_NAMES.items(),
    *_SHORT_NAMES,
    *(
        (f"{spdx_id}-or-later", f"{name} or later")
        for spdx_id, name in (*_LICENSE_NAMES.items(), *_SHORT_NAMES)
        if spdx_id in _GNU
    ),
    *(
        (f"CC-{short_name}-{version}", name)
        for short_name, full_name in _CREATIVE_COMMONS_VARIANTS.items()
        for version in ("3.0", "4.0")
        for name in (
            f"CC {short_name} {version}",
            f"a Creative Commons {full_name} {version}",
        )
    ),
]

# Identifiers recognized in SPDX tags, mapped to the license each one denotes.
_IDENTIFIERS = {
    **{spdx_id: spdx_id for spdx_id, _ in _LICENSE_NAME_PAIRS},
    **{f"{spdx_id}-only": spdx_id for spdx_id in _GNU},
    "Unlicense": "Unlicense",
}

TEMPLATES = (
    *(
        Template(spdx_id, f"{verb} {preposition} {name}")
        for spdx_id, name in _LICENSE_NAME_PAIRS
        for verb in ("Licensed", "Released")
        for preposition in ("under", "under the terms of")
    ),
    *(
        Template(f"{spdx_id}-or-later", _GNU_HEADER.format(*args))
        for spdx_id, args in _GNU.items()
    ),
    *(Template(*grant) for grant in _GRANTS.items()),
    *(
        Template(spdx_id, f"SPDX-License-Identifier: {tag_value}")
        for tag_value, spdx_id in _IDENTIFIERS.items()
    ),
)

# Word and bigram prefixes that mark the surrounding text as a candidate notice.
CUES = (
    "licens",
    "licenc",
    "permission",
    "redistribut",
    "rights reserved",
    "public domain",
    "creative commons",
    "cc by",
    "cc0",
    "apache",
    "gpl",
    "mpl 2",
    "under mit",
    "of mit",
)

# Words accepted in place of "Licensed" or "Released" in a one-line notice.
GRANTING_WORDS = (
    """are available covered distributed is licenced licensed offered provided
    published released relicensed shared""".split()
)
# Words that negate a notice later in the same sentence. Every "n't" is treated as "not".
NEGATION_WORDS = (
    """cannot except formerly if longer neither never no none nor not nothing previously
    unless whether""".split()
)
# Words that revoke or restrict a notice earlier in the same sentence.
QUALIFIER_WORDS = """anymore but clause except exception excluding forbidden later noncommercial not only
    plus prohibited restriction restrictions unless until with without""".split()

# Words that change which rights are granted. Numbers and words in a license identifier also count.
DECISIVE_WORDS = (
    "no",
    "not",
    "non",
    "never",
    "only",
    "except",
    "without",
    "lesser",
    "affero",
    "mozilla",
    "gnu",
    "commercial",
    "noncommercial",
    "sharealike",
    "noderivs",
    "noderivatives",
    "modify",
    "sell",
    "later",
    "forbidden",
    "prohibited",
)
