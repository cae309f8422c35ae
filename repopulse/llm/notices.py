"""Notices by which works name their license, under the license's usual identifier."""

from __future__ import annotations

import re

_GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License",
        "AGPL": "GNU Affero General Public License"}
_CREATIVE = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}

# Opening passages and other sentences that only this license has.
_PASSAGES = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            "this software and associated documentation files"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products "
                     "derived from this software"),
    ("BSD-2-Clause", "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE "
                     "COPYRIGHT"),
    ("ISC", "with or without fee is hereby granted, provided that the above copyright notice and "
            "this permission notice appear in all copies"),
    ("0BSD", "for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED"),
    ("CC0-1.0", "waived all copyright and related or neighboring rights to"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization "
                "obtaining a copy of the software and accompanying documentation"),
    ("Zlib", "In no event will the authors be held liable for any damages arising from the use of "
             "this software. Permission is granted to anyone to use this software"),
]

# Names that stand for the license wherever they occur.
_NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0",
                   "Apache License v2", "Apache 2.0 License", "Apache 2 License", "under Apache 2.0",
                   "under the Apache 2.0", "apache.org/licenses/LICENSE-2.0"],
    "Apache": ["under the Apache License", "under the Apache Software License"],
    "MIT": ["under the MIT License", "under MIT License", "under an MIT License",
            "under a MIT License", "The MIT License", "MIT License Copyright"],
    "ISC": ["under the ISC License", "under ISC License", "The ISC License",
            "ISC License Copyright"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "Three-Clause BSD", "New BSD License",
                     "Modified BSD License", "Revised BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Two-Clause BSD", "Simplified BSD License",
                     "FreeBSD License"],
    "BSD": ["under the BSD License", "under a BSD License", "under BSD License",
            "BSD-style License"],
    "CC0-1.0": ["CC0 1.0", "under CC0", "creativecommons.org/publicdomain/zero/1.0"],
    "Unlicense": ["under the Unlicense"],
    "BSL-1.0": ["Boost Software License"],
    "Zlib": ["under the zlib License"],
}
_VERSIONED = [("MPL", "Mozilla Public License", ["1.1", "2.0"]),
              ("EPL", "Eclipse Public License", ["1.0", "2.0"])]


def _gnu() -> list[tuple[str, str]]:
    found = []
    for short, versions in (("GPL", ["2", "3"]), ("LGPL", ["2.1", "3"]), ("AGPL", ["3"])):
        full = _GNU[short]
        found += [(short, f"under the {full}"), (short, f"the terms of the {full}"),
                  (short, f"under the {short}"), (short, f"under the GNU {short}")]
        for v in versions:
            name = f"{short}-{v if '.' in v else v + '.0'}"
            found += [(name, text) for text in (
                f"under the terms of the {full} as published by the Free Software Foundation, "
                f"either version {v} of the License", f"under the terms of version {v} of the {full}",
                f"{full} version {v}", f"{full} v{v}", f"{full} {v}", f"{short} version {v}",
                f"{short} v{v}", f"{short}v{v}", f"{short} {v}")]
    return found


def _creative_commons() -> list[tuple[str, str]]:
    """Those with a version stay under nine words, so that all of one has to be there."""
    found = []
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        full = "Creative Commons " + "-".join(_CREATIVE[part] for part in kind.split("-"))
        spelled = {full, full.replace("NoDerivatives", "NoDerivs"),
                   re.sub(r"(?<=[a-z])(?=[A-Z])", " ", full)}
        found += [(f"CC-{kind}", text) for text in (f"under CC {kind}", f"under a {full} License",
                                                    f"under the {full} License")]
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found += [(f"CC-{kind}-{v}", f"{text} {v}") for text in (
                f"CC {kind}", f"creativecommons.org/licenses/{kind}",
                *(text.removeprefix("Creative ") for text in sorted(spelled)))]
    return found


def _all() -> list[tuple[str, str]]:
    found = [*_PASSAGES, *((name, text) for name, texts in _NAMES.items() for text in texts),
             *_gnu(), *_creative_commons()]
    for short, full, versions in _VERSIONED:
        found.append((short, f"under the {full}"))
        for v in versions:
            found += [(f"{short}-{v}", text) for text in (
                f"{full} {v}", f"{full} version {v}", f"{full} v. {v}", f"{full} v{v}",
                f"{short} {v}", f"{short} v{v}")]
    for name in sorted({name for name, _ in found if not name.startswith("CC-")}):
        found += [(name, f"SPDX-License-Identifier: {name}"), (name, f"License: {name}")]
    british = [(name, re.sub(r"\bLicense\b", "Licence", text)) for name, text in found]
    return list(dict.fromkeys(found + british))


NOTICES = _all()
