"""Licence notices as they stand in files and on pages, by label.

The phrases name a licence wherever they stand; the notices are the public
standard wordings. Sibling licences differ in a few words, so ``TELLING`` has
those that a wording must hold to count as the licence's: one of each list.
"""

PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
        NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""",
    "apache-2": """you may not use this file except in compliance with the License. You may obtain a copy of the License
        at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations under
        the License.""",
    "mpl-2": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
        PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
        OF MERCHANTABILITY AND FITNESS.""",
    "epl-2": """This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0
        which is available at https://www.eclipse.org/legal/epl-2.0/""",
    "cc0": """To the extent possible under law, the author has waived all copyright and related or neighboring rights to this
        work under the CC0 1.0 Universal Public Domain Dedication.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means.""",
}

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution."""
NOTICES |= {
    "bsd-2": _BSD,
    "bsd-3": _BSD + """ Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission.""",
}

_CREATIVE_COMMONS = {"by": "", "by-sa": "-ShareAlike", "by-nd": "-NoDerivatives", "by-nc": "-NonCommercial",
                     "by-nc-sa": "-NonCommercial-ShareAlike", "by-nc-nd": "-NonCommercial-NoDerivatives"}
_GNU = {"gpl-2": ("", "2"), "gpl-3": ("", "3"), "lgpl-2": ("Library ", "2"), "lgpl-2.1": ("Lesser ", "2.1"), "lgpl-3": ("Lesser ", "3"),
        "agpl-3": ("Affero ", "3")}

NOTICES |= {f"cc-{k}": f"licensed under a Creative Commons Attribution{v} 4.0 International License" for k, v in _CREATIVE_COMMONS.items()}
NOTICES |= {k: f"licensed under the GNU {kind}General Public License, version {version}" for k, (kind, version) in _GNU.items()}
NOTICES |= {f"{k}-or-later": f"""This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU {kind}General Public License as published by the Free Software Foundation, either version {version} of the License, or (at
        your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
        WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
        {kind}General Public License for more details.""" for k, (kind, version) in _GNU.items()}

TELLING = {"apache-2": [["apache"]], "mpl-2": [["Mozilla Public License"], ["2 0"]], "isc": [["with or without fee", "with or without charge"]],
           "epl-2": [["Eclipse Public License"], ["2 0"]], "cc0": [["CC0"]], "bsd-3": [["endorse or promote"]]}
TELLING |= {f"cc-{k}": [[f"Attribution{name} {version}" for version in (1, 2, 3, 4) for name in {v, v.replace("Derivatives", "Derivs")}]]
            for k, v in _CREATIVE_COMMONS.items()}
TELLING |= {k + end: [[f"GNU {kind}General Public License"], [f"version {version}", f"v{version}", f"License {version}"], *later]
            for k, (kind, version) in _GNU.items() for end, later in (("", []), ("-or-later", [["any later version"]]))}
