"""Default text templates for license scanning, labeled with their SPDX identifiers."""

from pyspark.sql import DataFrame, SparkSession

from tilth.sources.tables import literal_table

PROPRIETARY = "LicenseRef-Proprietary"

_GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}

# The names used for each license in one-line notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "MPL-1.1": ["the Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    **{
        spdx_id: [f"the {name}, version {version}"]
        for spdx_id, (name, version, _) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{terms}-4.0": [
            f"CC {terms} 4.0",
            f"a Creative Commons {'-'.join(map(_CREATIVE_COMMONS_TERMS.get, terms.split('-')))} 4.0 International License",
        ]
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    },
}
_NOTICE_PREFIXES = ("Licensed under", "Released under", "This work is licensed under")

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied '
    "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular "
    "purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct, "
    "indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of "
    "substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any "
    "theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising "
    "in any way out of the use of this software, even if advised of the possibility of such damage."
)
_BSD_TERMS = {
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}",
}
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted"
)

# License titles, standard headers and grant clauses.
_LICENSE_EXCERPTS = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    *_BSD_TERMS.items(),
    *[(spdx_id, f"{terms} {_BSD_DISCLAIMER}") for spdx_id, terms in _BSD_TERMS.items()],
    ("0BSD", f"{_ISC_GRANT}."),
    (
        "ISC",
        f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("PSF-2.0", "Python Software Foundation License Version 2"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *[
        (spdx_id, f"{name} Version {version}, {date}")
        for spdx_id, (name, version, date) in _GNU_LICENSES.items()
    ],
    *[
        (
            spdx_id,
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) "
            "any later version.",
        )
        for spdx_id, (name, version, _) in _GNU_LICENSES.items()
    ],
    (PROPRIETARY, "All rights reserved."),
]

TEMPLATES = (
    *_LICENSE_EXCERPTS,
    *[
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _LICENSE_NAMES | dict(_LICENSE_EXCERPTS)
    ],
    *[
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}-{suffix}")
        for spdx_id in _GNU_LICENSES
        for suffix in ("only", "or-later")
    ],
    *[
        (spdx_id, f"{prefix} {name}.")
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ],
)


def load_default_templates(spark: SparkSession) -> DataFrame:
    """Return ``TEMPLATES`` as a DataFrame with ``license`` and ``text`` columns.

    Callers can extend it with full license texts or in-house licenses.
    """
    return literal_table(spark, TEMPLATES, "license string, text string")
