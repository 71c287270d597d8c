"""Text templates for common licenses, keyed by SPDX identifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, map_from_arrays, replace

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Creative Commons license variants. Each exists in all the versions below.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CREATIVE_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# The full name of each license. The SPDX identifier serves as its short name.
LICENSE_NAMES = {
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Apache-1.1": "Apache Software License, Version 1.1",
    "Apache-2.0": "Apache License, Version 2.0",
    "Artistic-1.0": "Artistic License",
    "Artistic-2.0": "Artistic License 2.0",
    "BSD-2-Clause": "Simplified BSD 2-Clause License",
    "BSD-3-Clause": "New BSD 3-Clause License",
    "BSL-1.0": "Boost Software License, Version 1.0",
    **{
        f"CC-{code}-{version}": f"Creative Commons {terms} {version} {jurisdiction} License"
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for version, jurisdiction in _CREATIVE_COMMONS_VERSIONS.items()
    },
    "CC0-1.0": "Creative Commons CC0 1.0 Universal Public Domain Dedication",
    "EPL-1.0": "Eclipse Public License, version 1.0",
    "EPL-2.0": "Eclipse Public License, version 2.0",
    "GFDL-1.2": "GNU Free Documentation License, version 1.2",
    "GFDL-1.3": "GNU Free Documentation License, version 1.3",
    "GPL-1.0": "GNU General Public License, version 1",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "LGPL-2.0": "GNU Library General Public License, version 2",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-1.1": "Mozilla Public License, version 1.1",
    "MPL-2.0": "Mozilla Public License, version 2.0",
    "PSF-2.0": "Python Software Foundation License, version 2",
    "Unlicense": "Unlicense",
}

# One-line notice templates. The placeholder accepts any full or short license name.
NOTICE_TEMPLATES = (
    "Licensed under the {}",
    "Released under the {}",
    "This work is distributed under the terms of the {}",
    "SPDX-License-Identifier: {}",
)

# Titles of licenses whose full text is much longer than any template.
LICENSE_TITLES = {
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
}

_GNU_HEADER = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the {}"
    " as published by the Free Software Foundation, either version {} of the License, or (at your"
    " option) any later version. It is distributed in the hope that it will be useful, but WITHOUT"
    " ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A"
    " PARTICULAR PURPOSE."
)
_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
    ' "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED'
    " WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
)

# The standard header or grant clause of each license.
LICENSE_TEXTS = {
    "AGPL-3.0": _GNU_HEADER.format("program", "GNU Affero General Public License", "3"),
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use'
    " this file except in compliance with the License. You may obtain a copy of the License at"
    " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in"
    ' writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT'
    " WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the"
    " specific language governing permissions and limitations under the License.",
    "BSD-2-Clause": _BSD_TEXT.format(""),
    "BSD-3-Clause": _BSD_TEXT.format(
        "Neither the name of the copyright holder nor the names of its contributors may be used to"
        " endorse or promote products derived from this software without specific prior written"
        " permission. "
    ),
    "GPL-1.0": _GNU_HEADER.format("program", "GNU General Public License", "1"),
    "GPL-2.0": _GNU_HEADER.format("program", "GNU General Public License", "2"),
    "GPL-3.0": _GNU_HEADER.format("program", "GNU General Public License", "3"),
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with"
    " or without fee is hereby granted, provided that the above copyright notice and this"
    ' permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR'
    " DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF"
    " MERCHANTABILITY AND FITNESS.",
    "LGPL-2.0": _GNU_HEADER.format(
        "library", "GNU Library General Public License", "2"
    ),
    "LGPL-2.1": _GNU_HEADER.format(
        "library", "GNU Lesser General Public License", "2.1"
    ),
    "LGPL-3.0": _GNU_HEADER.format("library", "GNU Lesser General Public License", "3"),
    ALL_RIGHTS_RESERVED: "All rights reserved.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
    ' software and associated documentation files (the "Software"), to deal in the Software without'
    " restriction, including without limitation the rights to use, copy, modify, merge, publish,"
    " distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the"
    " Software is furnished to do so, subject to the following conditions: The above copyright"
    " notice and this permission notice shall be included in all copies or substantial portions of"
    ' the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License,"
    " v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"
    " https://mozilla.org/MPL/2.0/.",
    "Unlicense": "This is free and unencumbered software released into the public domain. Anyone is"
    " free to copy, modify, publish, use, compile, sell, or distribute this software, either in"
    " source code form or as a compiled binary, for any purpose, commercial or non-commercial, and"
    " by any means.",
}


def build_standard_templates(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of `license` and `text` with several templates per license."""

    def to_dataframe(text_by_license: dict[str, str], value_col: str) -> DataFrame:
        license_map = map_from_arrays(
            lit(list(text_by_license)), lit(list(text_by_license.values()))
        )
        return spark.range(1, numPartitions=1).select(
            explode(license_map).alias("license", value_col)
        )

    notices_df = (
        to_dataframe(LICENSE_NAMES, "name")
        .withColumn("name", explode(array("license", "name")))
        .withColumn("notice", explode(lit(list(NOTICE_TEMPLATES))))
        .select("license", replace("notice", lit("{}"), "name").alias("text"))
    )
    return notices_df.union(to_dataframe(LICENSE_TITLES, "text")).union(
        to_dataframe(LICENSE_TEXTS, "text")
    )
