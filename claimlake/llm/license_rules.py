"""Signatures of licence notices, in order of priority.

Each line has a label and a regular expression over lower-case words with one
space between them; signs count as spaces, so "Version 2.0" reads "version 2
0".  ``@`` stands before the keyword, a plain word at which the rule is tried.
At one keyword the first rule that matches wins, so precise rules stand before
general ones.
"""

SIGNATURES = r"""
apache-2.0           (licensed )?under (the )?@apache (software )?license (version |v )?2( 0)?
apache-1.1           (licensed )?under (the )?@apache (software )?license (version |v )?1 1
apache-1.0           (licensed )?under (the )?@apache (software )?license (version |v )?1 0
apache-2.0           @apache (software )?license (version |v )?2( 0)?
apache-1.1           @apache (software )?license (version |v )?1 1
apache-1.0           @apache (software )?license (version |v )?1 0
apache-2.0           @apache 2( 0)? licen[cs]ed?
apache-2.0           www @apache org licenses license 2 0
apache-1.1           www @apache org licenses license 1 1
apache-2.0           license @apache 2 0
apache-unversioned   (licensed )?under (the )?@apache (software )?license
apache-unversioned   @apache (software )?license
apache-unversioned   @apache style license
agpl-3.0-or-later    gnu @affero general public license (as published by the free software foundation )?(either )?version 3( of the license)? or (at your option )?any later version
agpl-3.0             gnu @affero general public license (version |v )?3( 0)?
agpl-1.0             @affero general public license (version |v )?1( 0)?
agpl-unversioned     gnu @affero general public license
agpl-unversioned     @affero general public license
agpl-3.0-only        @agpl 3 0 only
agpl-3.0-or-later    @agpl 3 0 or later
agpl-3.0             @agpl (version |v )?3( 0)?
agpl-3.0             @agplv3
agpl-unversioned     @agpl licen[cs]ed?
lgpl-3.0-or-later    @gnu lesser general public license (either )?(version |v )?3( 0)? or (at your option )?(any )?later
lgpl-3.0             @gnu lesser general public license (version |v )?3( 0)?
lgpl-2.1-or-later    @gnu lesser general public license (either )?(version |v )?2 1 or (at your option )?(any )?later
lgpl-2.1             @gnu lesser general public license (version |v )?2 1
lgpl-2.0             @gnu library general public license (version |v )?2( 0)?
lgpl-unversioned     @gnu (lesser|library) general public license
gfdl-1.3             @gnu free documentation license (version |v )?1 3
gfdl-1.2             @gnu free documentation license (version |v )?1 2
gfdl-1.1             @gnu free documentation license (version |v )?1 1
gfdl-unversioned     @gnu free documentation license
gpl-3.0-or-later     @gnu general public license (as published by the free software foundation )?(either )?(version |v )?3( 0)?( of the license)? or (at your option )?(any )?later
gpl-2.0-or-later     @gnu general public license (as published by the free software foundation )?(either )?(version |v )?2( 0)?( of the license)? or (at your option )?(any )?later
gpl-3.0              (licensed )?under (the )?(terms of the )?@gnu general public license (version |v )?3( 0)?
gpl-2.0              (licensed )?under (the )?(terms of the )?@gnu general public license (version |v )?2( 0)?
gpl-1.0              (licensed )?under (the )?(terms of the )?@gnu general public license (version |v )?1( 0)?
gpl-3.0              @gnu general public license (version |v )?3( 0)?
gpl-2.0              @gnu general public license (version |v )?2( 0)?
gpl-1.0              @gnu general public license (version |v )?1( 0)?
gpl-unversioned      (licensed )?under (the )?(terms of the )?@gnu general public license
gpl-unversioned      @gnu general public license
gpl-unversioned      @gnu gpl
gpl-3.0              www @gnu org licenses gpl 3 0
gpl-2.0              www @gnu org licenses (old licenses )?gpl 2 0
lgpl-3.0             www @gnu org licenses lgpl 3 0
gpl-unversioned      www @gnu org licenses
all-permissive       @gnu all permissive license
lgpl-2.1-only        @lgpl 2 1 only
lgpl-2.1-or-later    @lgpl 2 1 or later
lgpl-3.0-only        @lgpl 3 0 only
lgpl-3.0-or-later    @lgpl 3 0 or later
lgpl-2.1             @lgpl (version |v )?2 1
lgpl-3.0             @lgpl (version |v )?3( 0)?
lgpl-3.0             @lgplv3
lgpl-unversioned     @lgpl licen[cs]ed?
gpl-2.0-only         @gpl 2 0 only
gpl-2.0-or-later     @gpl 2 0 or later
gpl-3.0-only         @gpl 3 0 only
gpl-3.0-or-later     @gpl 3 0 or later
gpl-2.0              @gpl (version |v )?2( 0)?
gpl-3.0              @gpl (version |v )?3( 0)?
gpl-2.0              @gplv2
gpl-3.0              @gplv3
gpl-unversioned      @gpl licen[cs]ed?
gpl-compatible       @gpl compatible licen[cs]e
mit-0                @mit no attribution license
mit-0                @mit 0 license
mit-x11              @mit x11 license
mit-advertising      @mit license with advertising
mit-modern           @mit license modern variant
mit                  (released|licensed|distributed|available) under (the )?(terms of the )?@mit (open source )?license
mit                  (released|licensed|distributed|available) under @mit
mit                  @mit (open source )?license
mit                  @mit licensed
mit                  @mit style license
mit                  opensource org licenses @mit
mit                  license @mit
mit                  @permission is hereby granted free of charge to any person obtaining a copy
isc                  @permission to use copy modify and or distribute this software for any purpose
hpnd                 @permission to use copy modify and distribute this software and its documentation
x11                  @x11 license
bsd-3-clause-clear   @bsd 3 clause clear license
bsd-4-clause         @bsd 4 clause
bsd-3-clause         @bsd 3 clause
bsd-2-clause-patent  @bsd 2 clause (plus )?patent
bsd-2-clause         @bsd 2 clause
bsd-1-clause         @bsd 1 clause
bsd-zero-clause      @bsd zero clause
bsd-zero-clause      @0bsd
bsd-2-clause         @simplified bsd license
bsd-3-clause         (new|revised|modified) @bsd license
bsd-4-clause         (old|original) @bsd license
bsd-unversioned      under (the |a )?@bsd (style )?license
bsd-unversioned      @bsd (style )?license
bsd-unversioned      @bsd licensed
bsd-2-clause         @freebsd license
bsd-3-clause         @redistribution and use in source and binary forms with or without modification are permitted
bsd-unversioned      @redistributions of source code must retain the above copyright notice
cc-by-nc-nd-4.0      (licensed )?under (a )?@cc by nc nd 4 0
cc-by-nc-nd-3.0      (licensed )?under (a )?@cc by nc nd 3 0
cc-by-nc-sa-4.0      (licensed )?under (a )?@cc by nc sa 4 0
cc-by-nc-sa-3.0      (licensed )?under (a )?@cc by nc sa 3 0
cc-by-nc-4.0         (licensed )?under (a )?@cc by nc 4 0
cc-by-nc-3.0         (licensed )?under (a )?@cc by nc 3 0
cc-by-nd-4.0         (licensed )?under (a )?@cc by nd 4 0
cc-by-sa-4.0         (licensed )?under (a )?@cc by sa 4 0
cc-by-sa-3.0         (licensed )?under (a )?@cc by sa 3 0
cc-by-4.0            (licensed )?under (a )?@cc by 4 0
cc-by-3.0            (licensed )?under (a )?@cc by 3 0
cc-by-nc-nd-4.0      @cc by nc nd 4 0
cc-by-nc-nd-3.0      @cc by nc nd 3 0
cc-by-nc-nd          @cc by nc nd
cc-by-nc-sa-4.0      @cc by nc sa 4 0
cc-by-nc-sa-3.0      @cc by nc sa 3 0
cc-by-nc-sa-2.5      @cc by nc sa 2 5
cc-by-nc-sa          @cc by nc sa
cc-by-nc-4.0         @cc by nc 4 0
cc-by-nc-3.0         @cc by nc 3 0
cc-by-nc             @cc by nc
cc-by-nd-4.0         @cc by nd 4 0
cc-by-nd-3.0         @cc by nd 3 0
cc-by-nd             @cc by nd
cc-by-sa-4.0         @cc by sa 4 0
cc-by-sa-3.0         @cc by sa 3 0
cc-by-sa-2.5         @cc by sa 2 5
cc-by-sa             @cc by sa
cc-by-4.0            @cc by 4 0
cc-by-3.0            @cc by 3 0
cc-by-2.5            @cc by 2 5
cc-by-2.0            @cc by 2 0
cc-by-unversioned    @cc by licen[cs]ed?
cc0-1.0              @cc0 1 0
cc0-1.0              @cc0 (public domain|universal|license)
cc0-1.0              @cc zero (public domain|universal|license)
cc-by-nc-nd          @creative commons attribution non ?commercial no ?deriv(ative)?s
cc-by-nc-sa          @creative commons attribution non ?commercial share ?alike
cc-by-nc             @creative commons attribution non ?commercial
cc-by-nd             @creative commons attribution no ?deriv(ative)?s
cc-by-sa-4.0         @creative commons attribution share ?alike (license )?4 0
cc-by-sa-3.0         @creative commons attribution share ?alike (license )?3 0
cc-by-sa             @creative commons attribution share ?alike
cc-by-4.0            @creative commons attribution (license )?4 0
cc-by-3.0            @creative commons attribution (license )?3 0
cc-by-unversioned    @creative commons attribution
cc0-1.0              @creative commons (cc0|zero)
cc-unspecified       @creative commons license
cc-by-nc-nd          @creativecommons org licenses by nc nd
cc-by-nc-sa          @creativecommons org licenses by nc sa
cc-by-nc             @creativecommons org licenses by nc
cc-by-nd             @creativecommons org licenses by nd
cc-by-sa             @creativecommons org licenses by sa
cc-by-unversioned    @creativecommons org licenses by
cc0-1.0              @creativecommons org publicdomain zero
mpl-2.0              @mozilla public license (version |v )?2( 0)?
mpl-1.1              @mozilla public license (version |v )?1 1
mpl-1.0              @mozilla public license (version |v )?1 0
mpl-unversioned      @mozilla public license
mpl-2.0              @mpl (version |v )?2( 0)?
mpl-1.1              @mpl (version |v )?1 1
epl-2.0              @eclipse public license (version |v )?2( 0)?
epl-1.0              @eclipse public license (version |v )?1( 0)?
epl-unversioned      @eclipse public license
edl-1.0              @eclipse distribution license
epl-2.0              @epl 2 0
epl-1.0              @epl 1 0
cddl-1.1             @common development and distribution license (version |v )?1 1
cddl-1.0             @common development and distribution license
cpl-1.0              @common public license
cpal-1.0             @common public attribution license
cddl-1.1             @cddl 1 1
cddl-1.0             @cddl 1 0
eupl-1.2             @european union public licen[cs]e (version |v )?1 2
eupl-1.1             @european union public licen[cs]e (version |v )?1 1
eupl-unversioned     @european union public licen[cs]e
eupl-1.2             @eupl (version |v )?1 2
artistic-2.0         @artistic license (version |v )?2( 0)?
artistic-1.0         @artistic license (version |v )?1( 0)?
artistic-unversioned @artistic license
perl                 same terms as @perl itself
bsl-1.0              @boost software license
busl-1.1             @business source license
zlib                 @zlib libpng license
zlib                 @zlib license
libpng               @libpng license
isc                  @isc license
ncsa                 @ncsa open source license
ncsa                 university of illinois @ncsa
psf-2.0              @python software foundation license
python               @python license
ruby                 @ruby license
php-3.01             @php license (version |v )?3 01
php-unversioned      @php license
openssl              @openssl license
unlicense            @unlicense
unlicense            free and @unencumbered software released into the public domain
wtfpl                do what the fuck you want to public license
wtfpl                @wtfpl
w3c                  @w3c software (notice and )?license
odbl-1.0             @open database license
odc-by-1.0           @open data commons attribution license
pddl-1.0             @open data commons public domain
ogl-uk-3.0           @open government licen[cs]e (version |v )?3( 0)?
ogl-uk               @open government licen[cs]e
ofl-1.1              @sil open font license
osl-3.0              @open software license (version |v )?3( 0)?
openrail             @open rail (m )?licen[cs]e
openrail             @openrail licen[cs]e
afl-3.0              @academic free license (version |v )?3( 0)?
afl-unversioned      @academic free license
ms-pl                @microsoft public license
ms-rl                @microsoft reciprocal license
upl-1.0              @universal permissive license
cecill-2.1           @cecill (free software license )?(version |v )?2 1
mulan-2.0            @mulan permissive software license
vim                  @vim license
tcl                  @tcl tk license
curl                 @curl license
icu                  @icu license
postgresql           @postgresql license
sleepycat            @sleepycat license
qpl-1.0              @q public license
elastic-2.0          @elastic license (version |v )?2( 0)?
sspl-1.0             @server side public license
json                 shall be used for good not @evil
public-domain        (released|dedicated|placed) (in|to|into) the @public domain
public-domain        in the @public domain
warranty-disclaimer  provided as is @without warranty of any kind
proprietary          all rights @reserved (no part of|unauthori[sz]ed|proprietary)
proprietary          @proprietary and confidential
"""


def signature_rules(text: str = SIGNATURES) -> list[dict[str, str]]:
    """The rules in order: ``label``, ``keyword`` and ``pattern``.

    Every label of a definite licence also gets a rule for the one-line tag that
    source files carry, "SPDX-License-Identifier:".
    """
    rules = []
    labels = {}
    for line in text.strip().splitlines():
        label, pattern = line.split(maxsplit=1)
        before, _, after = pattern.rpartition("@")
        if not label.endswith("unversioned"):
            labels[label] = label.replace("-", " ").replace(".", " ")
        rules.append({"label": label, "keyword": after.split()[0], "pattern": rf" {before}\|{after}(?= )"})
    tags = [
        {"label": label, "keyword": "spdx", "pattern": rf" \|spdx license identifier {words}(?= )"}
        for label, words in sorted(labels.items(), key=lambda x: -len(x[1]))
    ]
    return [*tags, *rules]
