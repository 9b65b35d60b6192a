from tablewright.cli import main

raise SystemExit(main())
