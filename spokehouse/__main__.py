from spokehouse.cli import main

raise SystemExit(main())
