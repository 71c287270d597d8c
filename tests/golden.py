"""A synthetic 20-line export that covers every cleaning rule and join edge case."""

LINES = """\
1;Emitted;t;101;0330;SO2;x;m;North;Central;Alpha;01001;2019;100,0
1;Emitted;t;101;0330;Sulphur;x;m;North;Central;Alpha;01001;2020;150,5
1;Emitted;t;101;0330;SO2;x;m;South;Central;Beta;02001;2020;49.5
1;Emitted;t;101;0330;SO2;x;m;South;Central;Beta;02001;2022;50
1;Captured;t;102;0337;CO;x;m;North;Hill;"Гамма; село";01002;2019;10000
1;Captured;t;102;0337;CO;x;m;North;Hill;"Гамма; село";01002;2020;10001
1;Emitted;t;101;0301;;x;m;South;;Delta;02002;2020;7
1;Emitted;t;101;0301;NO2;x;m;South;;Delta;02002;unknown;3
1;Emitted;t;101;0330;SO2;x;m;North;Central;Alpha;01001;2021;0
1;Emitted;t;101;0330;SO2;x;m;North;Central;Alpha;01001;2021;-5
1;Emitted;t;101;0330;SO2;x;m;North;Central;Alpha;01001;2020;9999999999,0
1;Emitted;t;101;CD;CD;x;m;North;Central;Alpha;01001;2020;1
1;Emitted;t;101;ND;ND;x;m;North;Central;Alpha;01001;2020;1
1;Emitted;t;101;0330;SO2;x;m;North;Central;Alpha;01001;2020;NA
;Emitted;t;101;0330;SO2;x;m;North;Central;Alpha;01001;2020;1
1;Emitted;t;101;0330;SO2;x;m;North;Central;Alpha;01001;2020;1;extra
1;Emitted;t;101;0330
2;Old name;t;201;0330;SO2;x;m;East;Port;Eps;03001;2020;10
2;New name;t;201;0330;SO2;x;m;East;Port;Eps town;03001;2021;20
1;Emitted;t;101;0330;SO2;x;m;West;Lake;Zeta;;2022;25
""".splitlines()
