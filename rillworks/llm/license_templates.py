"""Text templates for common licences, keyed by SPDX identifier."""

from collections.abc import Mapping, Sequence

# Only used as a fallback, because many open licences also start with "All rights reserved".
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Phrases that commonly precede a licence name.
_LEAD_IN_PHRASES = (
    "Licensed under",
    "Licensed under the",
    "Released under the",
    "This work is licensed under the",
)

# GNU licences as (qualifier before "General Public License", version).
_GNU_LICENSES = {
    "GPL-2.0": ("", "2"),
    "GPL-3.0": ("", "3"),
    "LGPL-2.1": ("Lesser", "2.1"),
    "LGPL-3.0": ("Lesser", "3"),
    "AGPL-3.0": ("Affero", "3"),
}

# Creative Commons variants and the full names of their abbreviations.
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}

# Names of the remaining licences.
_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "Unlicense": ["Unlicense"],
}

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

# Each licence's standard header, or the opening grant of its full text.
_NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    "BSD-2-Clause": _BSD_CLAUSES,
    "BSD-3-Clause": f"""{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {0} General Public License as published by the Free Software Foundation, either
version {1} of the License, or (at your option) any later version."""


def standard_templates() -> Mapping[str, Sequence[str]]:
    """Return each licence's templates: its SPDX tag, sentences naming it, and any notice."""
    names, notices = dict(_NAMES), dict(_NOTICES)
    for spdx_id, (family, version) in _GNU_LICENSES.items():
        names[spdx_id] = [f"GNU {family} General Public License, version {version}"]
        notices[spdx_id] = _GNU_NOTICE.format(family, version)
    for variant in _CC_VARIANTS:
        full_name = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        for version in ("3.0", "4.0"):
            aliases = [
                f"CC {variant} {version}",
                f"Creative Commons {full_name} {version}",
            ]
            names[f"CC-{variant}-{version}"] = aliases

    templates = {RIGHTS_RESERVED: ["All rights reserved."]}
    for spdx_id, license_names in names.items():
        sentences = [
            f"{lead_in} {name}"
            for name in license_names
            for lead_in in _LEAD_IN_PHRASES
        ]
        notice = [notices[spdx_id]] if spdx_id in notices else []
        templates[spdx_id] = [
            f"SPDX-License-Identifier: {spdx_id}",
            *sentences,
            *notice,
        ]
    return templates
