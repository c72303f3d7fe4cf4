from strikemart.cli import main

raise SystemExit(main())
