"""Templates for common license notices, keyed by SPDX identifier where one exists."""

from __future__ import annotations

# Common names for each license.
_LICENSE_NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL v3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL v3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL v3"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "CC0-1.0": ["CC0 1.0"],
}
# Creative Commons license elements and their valid combinations.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# The grant clause of each standard notice.
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {}"
    " Public License as published by the Free Software Foundation, either version {} of the"
    " License, or (at your option) any later version"
)
_NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies"
    ),
    # All BSD variants share this grant clause, so it identifies only the license family.
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted"
    ),
    "MPL-2.0": "Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "GPL-2.0": _GNU_NOTICE.format("General", 2),
    "GPL-3.0": _GNU_NOTICE.format("General", 3),
    "LGPL-2.1": _GNU_NOTICE.format("Lesser General", 2.1),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General", 3),
    "AGPL-3.0": _GNU_NOTICE.format("Affero General", 3),
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "All-Rights-Reserved": "All rights reserved",
}

# Full texts of the short permissive licenses.
_MIT_REMAINDER = (
    ", and to permit persons to whom the Software is furnished to do so, subject to the following"
    " conditions: The above copyright notice and this permission notice shall be included in all"
    ' copies or substantial portions of the Software. The software is provided "as is", without'
    " warranty of any kind, express or implied, including but not limited to the warranties of"
    " merchantability, fitness for a particular purpose and noninfringement. In no event shall the"
    " authors or copyright holders be liable for any claim, damages or other liability, whether in"
    " an action of contract, tort or otherwise, arising from, out of or in connection with the"
    " software or the use or other dealings in the software"
)
_BSD_CONDITIONS = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions"
    " and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission.",
)
_BSD_REMAINDER = (
    " provided that the following conditions are met: {} This software is provided by the copyright"
    ' holders and contributors "as is" and any express or implied warranties, including, but not'
    " limited to, the implied warranties of merchantability and fitness for a particular purpose"
    " are disclaimed. In no event shall the copyright holder or contributors be liable for any"
    " direct, indirect, incidental, special, exemplary, or consequential damages (including, but"
    " not limited to, procurement of substitute goods or services; loss of use, data, or profits;"
    " or business interruption) however caused and on any theory of liability, whether in contract,"
    " strict liability, or tort (including negligence or otherwise) arising in any way out of the"
    " use of this software, even if advised of the possibility of such damage"
)
FULL_TEXTS = {
    "MIT": _NOTICES["MIT"] + _MIT_REMAINDER,
    "BSD-2-Clause": _NOTICES["BSD"]
    + _BSD_REMAINDER.format(" ".join(_BSD_CONDITIONS[:2])),
    "BSD-3-Clause": _NOTICES["BSD"] + _BSD_REMAINDER.format(" ".join(_BSD_CONDITIONS)),
}


def standard_templates() -> list[tuple[str, str]]:
    """Return (license id, template text) pairs."""
    names = _all_names()
    statements = [
        (key, f"licensed under {name}")
        for key, aliases in names.items()
        for name in aliases
    ]
    spdx_tags = [
        (key, f"SPDX-License-Identifier: {key}") for key in [*names, "Unlicense"]
    ]
    return [*statements, *spdx_tags, *FULL_TEXTS.items(), *_NOTICES.items()]


def bare_names() -> list[tuple[str, str]]:
    """Return (license id, name) pairs for standalone mentions, such as in a heading or credit."""
    names = [
        (key, name) for key, aliases in _all_names().items() for name in [*aliases, key]
    ]
    # Require a "License:" prefix for acronyms such as MIT, which usually mean something else.
    labelled = [
        (key, f"License: {name}" if name.isalpha() else name) for key, name in names
    ]
    return [*dict.fromkeys(labelled), ("Unlicense", "The Unlicense")]


def _all_names() -> dict[str, list[str]]:
    names = dict(_LICENSE_NAMES)
    for kind in _CC_KINDS:
        full_name = "-".join(_CC_ELEMENTS[element] for element in kind.split("-"))
        for version in ("3.0", "4.0"):
            aliases = [
                f"CC {kind} {version}",
                f"Creative Commons {full_name} {version}",
            ]
            names[f"CC-{kind}-{version}"] = aliases
    return names
